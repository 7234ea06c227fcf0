WITH gauge_days AS (FROM $discharge_first_per_day)
SELECT * REPLACE (coalesce(readings, 0) AS readings) FROM $calendar
