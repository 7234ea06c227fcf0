WITH gauge_days AS (FROM $discharge_first_per_day)
SELECT * FROM $repaired_days
