WITH divided AS (
    SELECT basin_id, month(date) AS month_number, side, target_streamflow_cfs AS o
    FROM $split_features
), monthly AS (
    SELECT basin_id, month_number, avg(o) AS mean FROM divided WHERE side = 'train' GROUP BY ALL
), overall AS (
    SELECT basin_id, avg(o) AS mean FROM divided WHERE side = 'train' GROUP BY ALL
), pairs AS (
    SELECT struct_pack(basin_id) AS grp, o, coalesce(monthly.mean, overall.mean) AS s
    FROM divided LEFT JOIN monthly USING (basin_id, month_number) LEFT JOIN overall USING (basin_id)
    WHERE side = 'test'
)
SELECT basin_id, n, n_finite AS n_forecast, nse, rmse, mae FROM $skill
