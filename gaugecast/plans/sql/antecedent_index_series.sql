WITH panel AS (FROM $clean_panel)
SELECT * FROM $wetness
