-- The handed-in panel with one row per basin and date, and null for non-finite measures.
SELECT DISTINCT
    basin_id,
    date,
    CASE WHEN isfinite(streamflow_cfs) THEN streamflow_cfs END AS streamflow_cfs,
    CASE WHEN isfinite(precip_in) THEN precip_in END AS precip_in,
    CASE WHEN isfinite(air_temp_c) THEN air_temp_c END AS air_temp_c
FROM basin_days
