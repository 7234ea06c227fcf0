-- The rows of a relation features with their position and side at a test fraction of 0.2.
SELECT
    *,
    row_number() OVER (ORDER BY date, basin_id) AS row_position,
    CASE WHEN row_position <= greatest(1, floor(count(*) OVER () * (1 - 0.2::DOUBLE)))
        THEN 'train' ELSE 'test' END AS side
FROM features
