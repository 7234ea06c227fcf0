WITH flowing AS (
    SELECT
        basin_id,
        streamflow_cfs AS flow,
        precip_in,
        abs(flow - lag(streamflow_cfs) OVER (PARTITION BY basin_id ORDER BY date)) AS change
    FROM $clean_panel WHERE streamflow_cfs IS NOT NULL
)
SELECT
    basin_id,
    count(*) AS flow_days,
    avg(flow) AS mean_cfs,
    quantile_cont(flow, 0.05) AS p05_cfs,
    quantile_cont(flow, 0.5) AS p50_cfs,
    quantile_cont(flow, 0.95) AS p95_cfs,
    count(*) FILTER (flow <= 0) / count(*) AS dry_share,
    coalesce(sum(change), 0) / nullif(sum(abs(flow)), 0) AS flashiness,
    CASE WHEN isfinite(drainage_area_sqmi) AND drainage_area_sqmi > 0 AND sum(precip_in) > 0
        THEN 0.03719 * sum(flow) FILTER (precip_in IS NOT NULL)
            / (drainage_area_sqmi * sum(precip_in)) END AS runoff_ratio
FROM flowing LEFT JOIN catchments USING (basin_id)
GROUP BY basin_id, drainage_area_sqmi
