WITH shares AS (
    SELECT *, unnest([10, 20, 30]) AS test_percent
    FROM (SELECT *, count(*) OVER () AS n FROM $chronological_split)
), divided AS (
    SELECT *, row_position <= greatest(1, floor(n * (1 - test_percent / 100))) AS trains FROM shares
)
SELECT
    test_percent,
    count(*) FILTER (trains) AS train_rows,
    count(*) FILTER (NOT trains) AS test_rows,
    max(date) FILTER (trains) AS train_end,
    min(date) FILTER (NOT trains) AS test_start,
    max(date) FILTER (NOT trains) AS test_end,
    count(DISTINCT basin_id) FILTER (trains) AS train_basins,
    count(DISTINCT basin_id) FILTER (NOT trains) AS test_basins,
    count(DISTINCT basin_id) - train_basins AS unseen_basins
FROM divided GROUP BY test_percent
