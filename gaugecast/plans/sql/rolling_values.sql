SELECT basin_id, date, COLUMNS('_rolling_') FROM $featurized_panel
