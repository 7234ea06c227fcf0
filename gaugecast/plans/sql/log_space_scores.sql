WITH logged AS (
    WITH pairs AS (
        SELECT
            struct_pack(model_id, basin_id) AS grp,
            ln(1 + greatest(o, 0)) AS o,
            ln(1 + greatest(s, 0)) AS s
        FROM $finite_pairs
    )
    SELECT model_id, basin_id, nse AS log_nse, rmse AS log_rmse FROM $skill
), clipped AS (
    SELECT model_id, basin_id, count(*) FILTER (o < 0 OR s < 0) AS clipped_pairs
    FROM $finite_pairs GROUP BY ALL
)
SELECT model_id, basin_id, n_finite, clipped_pairs, nse, log_nse, log_rmse
FROM $series_skill JOIN logged USING (model_id, basin_id) JOIN clipped USING (model_id, basin_id)
