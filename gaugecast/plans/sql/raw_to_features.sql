WITH panel AS (FROM $load_daily_panel)
SELECT * FROM $featurized WHERE COLUMNS(*) IS NOT NULL
