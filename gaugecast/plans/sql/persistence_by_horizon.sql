WITH numbered AS (FROM $ordered_panel),
wanted AS (SELECT *, unnest([1, 2, 3, 7, 14, 30]) AS horizon FROM numbered),
pairs AS (
    SELECT
        struct_pack(today.basin_id, horizon) AS grp,
        later.streamflow_cfs AS o,
        today.streamflow_cfs AS s
    FROM wanted today
    LEFT JOIN numbered later
        ON later.basin_id = today.basin_id AND later.basin_row = today.basin_row + horizon
)
SELECT basin_id, horizon, n_finite AS n, nse, kge, rmse, mae, r2 FROM $skill
