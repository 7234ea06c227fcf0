-- The logged forecasts with a finite observation o and a finite forecast s.
SELECT *, observed_cfs AS o, simulated_cfs AS s
FROM forecast_pairs
WHERE isfinite(observed_cfs) AND isfinite(simulated_cfs)
