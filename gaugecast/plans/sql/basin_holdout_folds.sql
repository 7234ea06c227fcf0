WITH dealt AS (
    SELECT
        basin_id,
        ((row_number() OVER (ORDER BY basin_id) - 1) % 4)::INTEGER AS fold,
        count(*) AS basin_rows
    FROM $make_features GROUP BY basin_id
)
SELECT
    *,
    sum(basin_rows) OVER (PARTITION BY fold)::BIGINT AS fold_test_rows,
    sum(basin_rows) OVER ()::BIGINT - fold_test_rows AS fold_train_rows
FROM dealt
