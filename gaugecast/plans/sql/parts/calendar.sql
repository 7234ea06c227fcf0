-- Each basin's days of the study period, from its first to its last row of a relation gauge_days.
WITH spans AS (
    SELECT basin_id, min(date) AS first_day, max(date) AS last_day
    FROM gauge_days
    WHERE date BETWEEN '2015-01-01' AND '2023-12-31'
    GROUP BY basin_id
), every_day AS (
    SELECT basin_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
    FROM spans
)
SELECT * FROM every_day LEFT JOIN gauge_days USING (basin_id, date)
