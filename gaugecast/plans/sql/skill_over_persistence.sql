WITH days AS (FROM $final_pairs)
SELECT
    model_id,
    basin_id,
    count(*) AS compared_days,
    sqrt(avg((s - o) ** 2)) AS model_rmse,
    sqrt(avg((p - o) ** 2)) AS persistence_rmse,
    1 - (model_rmse / nullif(persistence_rmse, 0)) ** 2 AS skill
FROM days
JOIN (SELECT model_id, basin_id, date + 1 AS date, o AS p FROM days)
    USING (model_id, basin_id, date)
GROUP BY model_id, basin_id
