-- The catalog entry and the weather query of each locatable site of a relation wanted.
SELECT
    wanted.* EXCLUDE (first_day, last_day),
    name,
    lat,
    lon,
    'parameters=PRECTOTCORR%2CT2M&community=AG&longitude=' || lon || '&latitude=' || lat
        || '&start=' || strftime(first_day, '%Y%m%d') || '&end=' || strftime(last_day, '%Y%m%d')
        || '&format=JSON' AS query_string
FROM wanted JOIN basins USING (basin_id)
WHERE isfinite(lat) AND isfinite(lon)
