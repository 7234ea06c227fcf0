SELECT basin_id, date, COLUMNS('_lag_') FROM $featurized_panel
