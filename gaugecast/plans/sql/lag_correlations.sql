WITH numbered AS (FROM $ordered_panel),
wanted AS (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7, 14, 30]) AS lag_rows FROM numbered),
pairs AS (
    SELECT
        struct_pack(today.basin_id, lag_rows, source := unnest(['precip', 'flow'])) AS grp,
        today.streamflow_cfs AS o,
        unnest([earlier.precip_in, earlier.streamflow_cfs]) AS s
    FROM wanted today
    LEFT JOIN numbered earlier
        ON earlier.basin_id = today.basin_id AND earlier.basin_row = today.basin_row - lag_rows
)
SELECT
    basin_id,
    lag_rows,
    max(n_finite) FILTER (source = 'precip') AS precip_pairs,
    max(correlation) FILTER (source = 'precip') AS precip_correlation,
    max(n_finite) FILTER (source = 'flow') AS flow_pairs,
    max(correlation) FILTER (source = 'flow') AS flow_correlation
FROM $skill GROUP BY basin_id, lag_rows
