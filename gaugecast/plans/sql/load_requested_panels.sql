WITH wanted AS (
    SELECT request_id, unnest(sites) AS basin_id, first_day, last_day
    FROM $request_periods JOIN $validate_run_requests USING (request_id)
    WHERE accepted
), reported AS (
    SELECT struct_pack(request_id, basin_id) AS series, date, streamflow_cfs
    FROM wanted JOIN $discharge_first_per_day USING (basin_id)
    WHERE date BETWEEN first_day AND last_day
), measured AS (FROM reported WHERE streamflow_cfs IS NOT NULL),
with_weather AS (
    SELECT series, date, precip_in, air_temp_c
    FROM (SELECT series, min(date) AS first_day, max(date) AS last_day FROM reported GROUP BY 1)
    JOIN $ingest_weather w ON w.basin_id = series.basin_id AND date BETWEEN first_day AND last_day
), unrepaired AS (
    SELECT
        c.*,
        coalesce(
            a.streamflow_cfs + (b.streamflow_cfs - a.streamflow_cfs)
                * ((c.date - a.date) / nullif(b.date - a.date, 0)),
            a.streamflow_cfs,
            b.streamflow_cfs
        ) AS streamflow_cfs
    FROM with_weather c
    ASOF LEFT JOIN measured a ON a.series = c.series AND a.date <= c.date
    ASOF LEFT JOIN measured b ON b.series = c.series AND b.date >= c.date
    WHERE c.date - a.date <= 3 OR b.date - c.date <= 3
)
SELECT series.*, date, streamflow_cfs, precip_in, air_temp_c FROM $repaired_weather
