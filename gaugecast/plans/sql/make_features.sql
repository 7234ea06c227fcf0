SELECT * FROM $featurized_panel WHERE COLUMNS(*) IS NOT NULL
