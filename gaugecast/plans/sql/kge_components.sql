SELECT model_id, basin_id, n_finite, correlation, variability_ratio, bias_ratio, kge
FROM $series_skill WHERE n_finite > 0
