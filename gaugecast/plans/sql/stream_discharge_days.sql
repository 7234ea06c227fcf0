SELECT * FROM $discharge_first_per_day
