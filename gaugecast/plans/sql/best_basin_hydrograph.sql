SELECT
    pair_id,
    model_id,
    basin_id,
    name,
    nse,
    kge,
    row_number() OVER (PARTITION BY model_id ORDER BY date, pair_id) AS point_number,
    date,
    CASE WHEN isfinite(observed_cfs) THEN observed_cfs END AS observed_cfs,
    CASE WHEN isfinite(simulated_cfs) THEN simulated_cfs END AS simulated_cfs
FROM forecast_pairs JOIN $best_basin USING (model_id, basin_id)
