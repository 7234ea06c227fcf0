WITH fates AS (
    SELECT
        basin_id,
        date,
        copies,
        CASE
            WHEN row_number() OVER (PARTITION BY basin_id ORDER BY date) <= 30 THEN 'warm_up'
            WHEN date = max(date) OVER (PARTITION BY basin_id) THEN 'unlabelled'
            WHEN target_streamflow_cfs IS NOT NULL THEN 'feature'
            ELSE 'incomplete'
        END AS fate
    FROM (SELECT basin_id, date, count(*) AS copies FROM basin_days GROUP BY ALL)
    LEFT JOIN $make_features USING (basin_id, date)
)
SELECT
    basin_id,
    sum(copies)::BIGINT AS stored_rows,
    count(*) AS panel_rows,
    count(*) FILTER (fate = 'warm_up') AS warm_up_rows,
    count(*) FILTER (fate = 'unlabelled') AS unlabelled_rows,
    count(*) FILTER (fate = 'feature') AS feature_rows,
    count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
    min(date) AS first_date,
    max(date) AS last_date,
    last_date - first_date + 1 - panel_rows AS absent_days
FROM fates GROUP BY basin_id
