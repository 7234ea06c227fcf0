SELECT basin_id, date, row_position, side FROM $split_features
