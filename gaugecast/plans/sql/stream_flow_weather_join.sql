SELECT basin_id, date, streamflow_cfs, coalesce(precip_in, 0) AS precip_in, air_temp_c
FROM $discharge_first_per_day JOIN $ingest_weather USING (basin_id, date)
WHERE streamflow_cfs IS NOT NULL AND basin_id IN (SELECT basin_id FROM basins)
