-- The wetness recurrence at two decays, stepped row by row through a relation panel.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        basin_id,
        date,
        coalesce(precip_in, 0) AS rain,
        row_number() OVER (PARTITION BY basin_id ORDER BY date) AS step
    FROM panel
), walk (basin_id, step, index_085, index_099) AS (
    SELECT basin_id, step, 0::DOUBLE, 0::DOUBLE FROM numbered WHERE step = 1
    UNION ALL
    SELECT basin_id, step + 1, rain + 0.85 * index_085, rain + 0.99 * index_099
    FROM walk JOIN numbered USING (basin_id, step)
)
SELECT basin_id, date, index_085, index_099 FROM numbered JOIN walk USING (basin_id, step)
