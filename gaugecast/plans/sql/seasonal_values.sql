SELECT basin_id, date, day_of_year, day_sin, day_cos FROM $featurized_panel
