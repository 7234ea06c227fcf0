WITH wanted AS (
    SELECT request_id, unnest(sites) AS basin_id, first_day, last_day
    FROM $request_periods WHERE period_ok
)
SELECT * FROM $weather_queries
