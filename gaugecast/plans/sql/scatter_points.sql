SELECT pair_id, model_id, observed_cfs, simulated_cfs, axis_limit
FROM $finite_pairs JOIN $scatter_axis_limits USING (model_id)
