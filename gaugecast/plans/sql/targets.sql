SELECT
    basin_id,
    date,
    streamflow_cfs,
    target_streamflow_cfs,
    list_count([*COLUMNS(* EXCLUDE (basin_id, date, target_streamflow_cfs))]) = 30 AS has_features
FROM $featurized_panel
