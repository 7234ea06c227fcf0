SELECT
    basin_id,
    date,
    first(streamflow_cfs ORDER BY seq) AS kept_cfs,
    last(streamflow_cfs ORDER BY seq) FILTER (streamflow_cfs IS NOT NULL) AS latest_cfs,
    max(seq) FILTER (streamflow_cfs IS NOT NULL) AS latest_seq,
    latest_cfs - kept_cfs AS change_cfs,
    count(DISTINCT streamflow_cfs) AS distinct_values
FROM $readings
WHERE date IS NOT NULL
GROUP BY basin_id, date
HAVING latest_cfs IS NOT NULL AND (kept_cfs IS NULL OR kept_cfs <> latest_cfs)
