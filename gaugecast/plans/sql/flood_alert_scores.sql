WITH thresholds AS (
    SELECT
        model_id,
        basin_id,
        list(o ORDER BY o)[floor(0.95::DOUBLE * (count(*) - 1))::BIGINT + 1] AS flood_cfs
    FROM $finite_pairs GROUP BY model_id, basin_id
)
SELECT
    model_id,
    basin_id,
    flood_cfs,
    count(*) FILTER (o > flood_cfs AND s > flood_cfs) AS hits,
    count(*) FILTER (o > flood_cfs AND s <= flood_cfs) AS misses,
    count(*) FILTER (o <= flood_cfs AND s > flood_cfs) AS false_alarms,
    hits / nullif(hits + misses, 0) AS hit_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
    hits / nullif(hits + misses + false_alarms, 0) AS critical_success_index
FROM $finite_pairs JOIN thresholds USING (model_id, basin_id)
GROUP BY model_id, basin_id, flood_cfs
