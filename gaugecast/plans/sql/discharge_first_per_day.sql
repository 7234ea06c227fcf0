SELECT
    basin_id,
    date,
    min(seq) AS seq,
    first(streamflow_cfs ORDER BY seq) AS streamflow_cfs,
    count(*) AS readings
FROM $readings
WHERE date IS NOT NULL
GROUP BY basin_id, date
