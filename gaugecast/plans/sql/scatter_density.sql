SELECT
    model_id,
    greatest(-1, least(50, floor(50 * o / axis_limit + 1e-9)))::INTEGER AS observed_bin,
    greatest(-1, least(50, floor(50 * s / axis_limit + 1e-9)))::INTEGER AS simulated_bin,
    count(*) AS pair_count,
    count(DISTINCT basin_id) AS basin_count
FROM $finite_pairs JOIN $scatter_axis_limits USING (model_id)
WHERE axis_limit > 0
GROUP BY ALL
