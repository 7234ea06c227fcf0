-- Every day of the handed-in panel with its features and target, nulls kept.
WITH panel AS (FROM $clean_panel)
SELECT * FROM $featurized
