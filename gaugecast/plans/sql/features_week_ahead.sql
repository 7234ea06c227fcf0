WITH shifted AS (
    SELECT
        basin_id,
        date,
        streamflow_cfs,
        precip_in,
        air_temp_c,
        lag(precip_in, 1) OVER series AS precip_in_lag_1d,
        lag(precip_in, 3) OVER series AS precip_in_lag_3d,
        lag(precip_in, 10) OVER series AS precip_in_lag_10d,
        lag(precip_in, 60) OVER series AS precip_in_lag_60d,
        lag(streamflow_cfs, 1) OVER series AS streamflow_cfs_lag_1d,
        lag(streamflow_cfs, 3) OVER series AS streamflow_cfs_lag_3d,
        lag(streamflow_cfs, 10) OVER series AS streamflow_cfs_lag_10d,
        lag(streamflow_cfs, 60) OVER series AS streamflow_cfs_lag_60d,
        COLUMNS('_rolling_|^day_'),
        antecedent_precip_index,
        lead(streamflow_cfs, 7) OVER series AS target_streamflow_cfs
    FROM $featurized_panel
    WINDOW series AS (PARTITION BY basin_id ORDER BY date)
)
SELECT * FROM shifted WHERE COLUMNS(*) IS NOT NULL
