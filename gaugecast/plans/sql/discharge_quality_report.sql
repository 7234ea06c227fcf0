WITH sent AS (
    SELECT basin_id, count(*) AS readings, count(*) - count(date) AS undated
    FROM $readings GROUP BY basin_id
)
SELECT
    basin_id,
    sent.readings,
    undated,
    count(date) AS day_count,
    sent.readings - undated - day_count AS repeats,
    day_count - count(streamflow_cfs) AS days_without_value,
    count(*) FILTER (streamflow_cfs < 0) AS negative_days,
    min(date) AS first_date,
    max(date) AS last_date,
    basin_id IN (SELECT basin_id FROM basins) AS in_catalog
FROM sent LEFT JOIN $discharge_first_per_day USING (basin_id)
GROUP BY basin_id, sent.readings, undated
