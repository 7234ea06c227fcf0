WITH wanted AS (
    SELECT basin_id, DATE '2015-01-01' AS first_day, DATE '2023-12-31' AS last_day FROM basins
)
SELECT * FROM $weather_queries
