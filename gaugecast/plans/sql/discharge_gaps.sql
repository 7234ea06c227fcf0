WITH runs AS (
    SELECT
        *,
        count(streamflow_cfs) OVER (PARTITION BY basin_id ORDER BY date) AS measured_before,
        count(streamflow_cfs) OVER (PARTITION BY basin_id) AS measured
    FROM $discharge_calendar
)
SELECT
    basin_id,
    min(date) AS gap_start,
    max(date) AS gap_end,
    count(*)::INTEGER AS gap_days,
    CASE
        WHEN measured = 0 THEN 'whole'
        WHEN measured_before = 0 THEN 'leading'
        WHEN measured_before = measured THEN 'trailing'
        ELSE 'inner'
    END AS kind,
    least(gap_days, CASE kind WHEN 'whole' THEN 0 WHEN 'inner' THEN 6 ELSE 3 END) AS filled_days
FROM runs
WHERE streamflow_cfs IS NULL
GROUP BY basin_id, measured_before, measured
