WITH requests AS (FROM $request_periods),
wanted AS (SELECT request_id, unnest(sites) AS basin_id, first_day, last_day FROM requests),
reported AS (
    SELECT DISTINCT request_id, basin_id
    FROM wanted JOIN $discharge_first_per_day USING (basin_id)
    WHERE date BETWEEN first_day AND last_day
)
SELECT
    request_id,
    period_ok,
    fraction_ok,
    count(wanted.basin_id) AS site_count,
    site_count - count(basins.basin_id) AS unknown_sites,
    CASE WHEN period_ok THEN site_count - count(reported.basin_id) END AS sites_without_discharge,
    period_ok AND fraction_ok AND site_count > 0 AND unknown_sites + sites_without_discharge = 0
        AS accepted
FROM requests
LEFT JOIN wanted USING (request_id)
LEFT JOIN basins USING (basin_id)
LEFT JOIN reported USING (request_id, basin_id)
GROUP BY request_id, period_ok, fraction_ok
