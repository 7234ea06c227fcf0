SELECT * EXCLUDE (o, s), s - o AS error_cfs FROM $finite_pairs
