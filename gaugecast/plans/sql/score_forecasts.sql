WITH pairs AS (
    SELECT struct_pack(model_id) AS grp, observed_cfs AS o, simulated_cfs AS s FROM forecast_pairs
)
SELECT model_id, n, n_finite, nse, kge, rmse, mae, r2 FROM $skill
