SELECT basin_id, date, precip_in, air_temp_c, payload_id
FROM $payload_days
WHERE status = 'ok' AND date IS NOT NULL
