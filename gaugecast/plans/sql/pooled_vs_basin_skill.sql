WITH centred AS (
    SELECT
        *,
        o - avg(o) OVER (PARTITION BY model_id) AS from_overall,
        o - avg(o) OVER (PARTITION BY model_id, basin_id) AS from_basin
    FROM $finite_pairs
), pooled AS (
    SELECT
        model_id,
        CASE WHEN max(o) > min(o) THEN sum(from_overall ** 2) END AS scatter,
        1 - sum((o - s) ** 2) / scatter AS pooled_nse,
        1 - sum(from_basin ** 2) / scatter AS between_basin_share
    FROM centred GROUP BY model_id
)
SELECT
    model_id,
    pooled_nse,
    count(nse) AS scored_basins,
    median(nse) AS median_nse,
    min(nse) AS worst_nse,
    max(nse) AS best_nse,
    count(*) FILTER (nse < -1e-9) AS failing_basins,
    between_basin_share
FROM pooled JOIN $series_skill USING (model_id)
GROUP BY ALL
