SELECT
    payload_id,
    basin_id,
    status,
    CASE WHEN status = 'ok' THEN count(date) END AS day_count,
    CASE WHEN status = 'ok' THEN min(date) END AS first_date,
    CASE WHEN status = 'ok' THEN max(date) END AS last_date,
    day_count - count(precip_in) AS missing_precip,
    day_count - count(air_temp_c) AS missing_temp
FROM $payload_days
GROUP BY payload_id, basin_id, status
