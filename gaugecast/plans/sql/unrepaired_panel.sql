SELECT basin_id, date, streamflow_cfs, precip_in, air_temp_c, seq, payload_id
FROM $discharge_first_per_day JOIN $ingest_weather USING (basin_id, date)
WHERE date BETWEEN '2015-01-01' AND '2023-12-31' AND basin_id IN (SELECT basin_id FROM basins)
