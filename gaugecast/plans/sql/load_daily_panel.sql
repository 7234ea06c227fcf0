WITH unrepaired AS (
    SELECT basin_id AS series, date, streamflow_cfs, precip_in, air_temp_c
    FROM $ingest_discharge JOIN $ingest_weather USING (basin_id, date)
    WHERE basin_id IN (SELECT basin_id FROM basins)
)
SELECT series AS basin_id, date, streamflow_cfs, precip_in, air_temp_c FROM $repaired_weather
