-- The last finite pair of each model, basin and day.
SELECT * FROM $finite_pairs
QUALIFY row_number() OVER (PARTITION BY model_id, basin_id, date ORDER BY pair_id DESC) = 1
