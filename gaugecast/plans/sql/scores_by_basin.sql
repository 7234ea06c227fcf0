SELECT model_id, basin_id, name, n, n_finite, nse, kge, rmse, mae, r2
FROM $series_skill LEFT JOIN basins USING (basin_id)
