-- The skill of each model in each basin.
WITH pairs AS (
    SELECT struct_pack(model_id, basin_id) AS grp, observed_cfs AS o, simulated_cfs AS s
    FROM forecast_pairs
)
SELECT * FROM $skill
