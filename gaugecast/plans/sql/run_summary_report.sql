WITH scores AS (
    SELECT model_id, 'overall' AS scope, NULL AS basin, NULL AS name, n, nse FROM $score_forecasts
    UNION ALL
    SELECT model_id, 'per_basin', basin_id, name, n, nse FROM $scores_by_basin
), periods AS (
    SELECT model_id, basin_id, min(date)::VARCHAR AS period_start, max(date)::VARCHAR AS period_end
    FROM forecast_pairs GROUP BY model_id, ROLLUP (basin_id)
)
SELECT
    scores.model_id,
    scope,
    coalesce(basin, 'all') AS basin_id,
    model_name,
    name,
    n,
    period_start,
    period_end,
    round_even(nse, 3) AS nse_digest
FROM scores
LEFT JOIN forecast_models USING (model_id)
JOIN periods ON periods.model_id = scores.model_id AND periods.basin_id IS NOT DISTINCT FROM basin
