WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_id, basin_id ORDER BY o) - 1 AS c,
        count(*) OVER (PARTITION BY model_id, basin_id) AS m,
        CASE WHEN 10 * c < 3 * m THEN 'low' WHEN 10 * c >= 9 * m THEN 'high' ELSE 'middle' END
            AS regime
    FROM $finite_pairs
), pairs AS (SELECT struct_pack(model_id, basin_id, regime) AS grp, o, s FROM ranked)
SELECT model_id, basin_id, regime, n_finite, mean_observed, mean_error, mae, rmse FROM $skill
