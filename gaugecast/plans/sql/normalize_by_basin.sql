SELECT
    basin_id,
    date,
    side,
    avg(streamflow_cfs) FILTER (side = 'train') OVER basin AS flow_mean,
    CASE WHEN count(DISTINCT streamflow_cfs) FILTER (side = 'train') OVER basin = 1 THEN 0
        ELSE stddev_pop(streamflow_cfs) FILTER (side = 'train') OVER basin END AS flow_std,
    (streamflow_cfs - flow_mean) / nullif(flow_std, 0) AS flow_z,
    (target_streamflow_cfs - flow_mean) / nullif(flow_std, 0) AS target_z
FROM $split_features
WINDOW basin AS (PARTITION BY basin_id)
