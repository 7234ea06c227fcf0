SELECT
    basin_id,
    count(*) OVER (PARTITION BY basin_id) AS day_count,
    date AS last_date,
    streamflow_cfs,
    COLUMNS('_rolling_'),
    antecedent_precip_index
FROM $featurized_panel
QUALIFY date = max(date) OVER (PARTITION BY basin_id)
