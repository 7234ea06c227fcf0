SELECT model_id, quantile_cont(observed_cfs, 0.995) AS axis_limit
FROM forecast_pairs WHERE isfinite(observed_cfs) GROUP BY model_id
