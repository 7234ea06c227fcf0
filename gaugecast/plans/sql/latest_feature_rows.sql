WITH newest AS (
    SELECT * EXCLUDE (target_streamflow_cfs) FROM $featurized_panel
    QUALIFY date = max(date) OVER (PARTITION BY basin_id)
)
SELECT * FROM newest WHERE COLUMNS(*) IS NOT NULL
