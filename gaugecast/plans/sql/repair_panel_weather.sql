WITH unrepaired AS (
    SELECT basin_id AS series, * FROM $clean_panel WHERE streamflow_cfs IS NOT NULL
)
SELECT series AS basin_id, * EXCLUDE (series) FROM $repaired_weather
