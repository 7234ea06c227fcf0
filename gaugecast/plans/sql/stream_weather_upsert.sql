SELECT *, count(*) OVER (PARTITION BY basin_id, date) AS versions
FROM $fetched_weather
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY basin_id, date)
