-- The relation gauge_days on a full calendar, filled within three days of a measured one.
WITH laid_out AS (FROM $calendar),
measured AS (FROM laid_out WHERE streamflow_cfs IS NOT NULL)
SELECT
    c.basin_id,
    c.date,
    coalesce(
        c.streamflow_cfs,
        a.streamflow_cfs
            + (b.streamflow_cfs - a.streamflow_cfs) * (c.date - a.date) / (b.date - a.date),
        a.streamflow_cfs,
        b.streamflow_cfs
    ) AS streamflow_cfs,
    c.streamflow_cfs IS NULL AS filled
FROM laid_out c
ASOF LEFT JOIN measured a ON a.basin_id = c.basin_id AND a.date <= c.date
ASOF LEFT JOIN measured b ON b.basin_id = c.basin_id AND b.date >= c.date
WHERE c.date - a.date <= 3 OR b.date - c.date <= 3
