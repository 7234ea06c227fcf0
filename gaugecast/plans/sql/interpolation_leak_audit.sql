WITH features AS (FROM $raw_to_features),
flags AS (
    SELECT
        basin_id,
        date,
        filled AS of_flow,
        lead(filled) OVER (PARTITION BY basin_id ORDER BY date) AS of_target,
        weather.air_temp_c IS NULL AS of_temp
    FROM $ingest_discharge JOIN $ingest_weather weather USING (basin_id, date)
)
SELECT
    basin_id,
    side,
    count(*) AS row_count,
    count(*) FILTER (of_flow) AS filled_flow,
    count(*) FILTER (of_target) AS filled_target,
    count(*) FILTER (of_temp) AS filled_temp,
    count(*) FILTER (of_flow OR of_target OR of_temp) AS any_filled
FROM $sides JOIN flags USING (basin_id, date)
GROUP BY basin_id, side
