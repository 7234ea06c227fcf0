SELECT *, row_number() OVER (PARTITION BY basin_id ORDER BY date)::INTEGER AS basin_row
FROM $clean_panel
