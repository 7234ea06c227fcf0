-- Every row of a relation panel with the standard features and the next-day target, nulls kept.
SELECT
    basin_id,
    date,
    streamflow_cfs,
    precip_in,
    air_temp_c,
    lag(precip_in, 1) OVER series AS precip_in_lag_1d,
    lag(precip_in, 2) OVER series AS precip_in_lag_2d,
    lag(precip_in, 3) OVER series AS precip_in_lag_3d,
    lag(precip_in, 4) OVER series AS precip_in_lag_4d,
    lag(precip_in, 5) OVER series AS precip_in_lag_5d,
    lag(precip_in, 6) OVER series AS precip_in_lag_6d,
    lag(precip_in, 7) OVER series AS precip_in_lag_7d,
    lag(precip_in, 14) OVER series AS precip_in_lag_14d,
    lag(precip_in, 30) OVER series AS precip_in_lag_30d,
    lag(streamflow_cfs, 1) OVER series AS streamflow_cfs_lag_1d,
    lag(streamflow_cfs, 2) OVER series AS streamflow_cfs_lag_2d,
    lag(streamflow_cfs, 3) OVER series AS streamflow_cfs_lag_3d,
    lag(streamflow_cfs, 4) OVER series AS streamflow_cfs_lag_4d,
    lag(streamflow_cfs, 5) OVER series AS streamflow_cfs_lag_5d,
    lag(streamflow_cfs, 6) OVER series AS streamflow_cfs_lag_6d,
    lag(streamflow_cfs, 7) OVER series AS streamflow_cfs_lag_7d,
    lag(streamflow_cfs, 14) OVER series AS streamflow_cfs_lag_14d,
    lag(streamflow_cfs, 30) OVER series AS streamflow_cfs_lag_30d,
    CASE WHEN count(streamflow_cfs) OVER week = 7 THEN avg(streamflow_cfs) OVER week END
        AS streamflow_rolling_mean_7d,
    CASE WHEN count(streamflow_cfs) OVER month = 30 THEN avg(streamflow_cfs) OVER month END
        AS streamflow_rolling_mean_30d,
    CASE WHEN count(precip_in) OVER week = 7 THEN sum(precip_in) OVER week END
        AS precip_rolling_sum_7d,
    CASE WHEN count(precip_in) OVER month = 30 THEN sum(precip_in) OVER month END
        AS precip_rolling_sum_30d,
    CASE WHEN count(air_temp_c) OVER week = 7 THEN avg(air_temp_c) OVER week END
        AS air_temp_rolling_mean_7d,
    dayofyear(date)::INTEGER AS day_of_year,
    sin(2 * pi() * dayofyear(date) / 366) AS day_sin,
    cos(2 * pi() * dayofyear(date) / 366) AS day_cos,
    index_085 AS antecedent_precip_index,
    lead(streamflow_cfs) OVER series AS target_streamflow_cfs
FROM panel JOIN $wetness USING (basin_id, date)
WINDOW
    series AS (PARTITION BY basin_id ORDER BY date),
    week AS (PARTITION BY basin_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    month AS (PARTITION BY basin_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
