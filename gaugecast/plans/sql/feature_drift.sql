WITH stacked AS (
    UNPIVOT $split_features
    ON COLUMNS(* EXCLUDE (basin_id, date, target_streamflow_cfs, row_position, side))
    INTO NAME feature VALUE value
), seen AS (
    SELECT
        feature,
        avg(value) AS train_mean,
        stddev_pop(value) AS train_std,
        min(value) AS low,
        max(value) AS high
    FROM stacked WHERE side = 'train' GROUP BY feature
)
SELECT
    feature,
    train_mean,
    avg(value) AS test_mean,
    train_std,
    CASE WHEN high > low THEN (test_mean - train_mean) / train_std END AS mean_shift,
    count(*) FILTER (low - value > 1e-6) AS below_range,
    count(*) FILTER (value - high > 1e-6) AS above_range
FROM stacked JOIN seen USING (feature)
WHERE side = 'test'
GROUP BY feature, train_mean, train_std, low, high
