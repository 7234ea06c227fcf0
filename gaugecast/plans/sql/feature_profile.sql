SELECT
    feature,
    list_position(
        ['streamflow_cfs', 'precip_in', 'air_temp_c']
            || ['precip_in_lag_' || k || 'd' FOR k IN [1, 2, 3, 4, 5, 6, 7, 14, 30]]
            || ['streamflow_cfs_lag_' || k || 'd' FOR k IN [1, 2, 3, 4, 5, 6, 7, 14, 30]]
            || ['streamflow_rolling_mean_7d', 'streamflow_rolling_mean_30d']
            || ['precip_rolling_sum_7d', 'precip_rolling_sum_30d', 'air_temp_rolling_mean_7d']
            || ['day_of_year', 'day_sin', 'day_cos', 'antecedent_precip_index'],
        feature
    ) AS feature_position,
    count(*) AS row_count,
    count(DISTINCT basin_id) AS basin_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_pop(value) AS std_value,
    CASE WHEN min(value) < max(value) AND min(target_streamflow_cfs) < max(target_streamflow_cfs)
        THEN corr(value, target_streamflow_cfs) END AS target_correlation
FROM (
    UNPIVOT $make_features ON COLUMNS(* EXCLUDE (basin_id, date, target_streamflow_cfs))
    INTO NAME feature VALUE value
)
GROUP BY feature
