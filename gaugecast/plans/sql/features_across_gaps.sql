WITH reach AS (
    SELECT
        basin_id,
        date,
        lead(date) OVER (PARTITION BY basin_id ORDER BY date) AS target_date,
        lag(date, 30) OVER (PARTITION BY basin_id ORDER BY date) AS lookback_date,
        (target_date - date)::INTEGER AS target_days,
        (date - lookback_date)::INTEGER AS lookback_days
    FROM $clean_panel
)
SELECT * FROM reach SEMI JOIN $make_features USING (basin_id, date)
WHERE target_days > 1 OR lookback_days > 30
