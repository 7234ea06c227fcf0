SELECT
    basin_id,
    year(date)::INTEGER AS calendar_year,
    count(*) FILTER (filled IS NOT NULL AND payload_id IS NOT NULL) AS both_days,
    count(*) FILTER (payload_id IS NULL) AS discharge_only,
    count(*) FILTER (filled IS NULL) AS weather_only,
    bool_or(basin_id IN (SELECT basin_id FROM basins)) AS in_catalog
FROM $ingest_discharge FULL JOIN $ingest_weather USING (basin_id, date)
WHERE date BETWEEN '2015-01-01' AND '2023-12-31'
GROUP BY 1, 2
