WITH pairs AS (
    SELECT
        struct_pack(model_id, basin_id, month_start := date_trunc('month', date)::DATE) AS grp,
        observed_cfs AS o,
        simulated_cfs AS s
    FROM forecast_pairs
)
SELECT model_id, basin_id, month_start, n, n_finite, nse, kge, rmse, mae, r2 FROM $skill
