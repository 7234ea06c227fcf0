-- Every reading of the gauge feed with its date and value, either of which may be null.
WITH raw AS (
    SELECT basin_id, seq, received_at, datetime AS day_text, p00060_mean AS value_text
    FROM gauge_readings
)
SELECT * FROM $parsed_text
