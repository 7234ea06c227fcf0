WITH features AS (FROM $raw_to_features),
pairs AS (
    SELECT
        unnest([
            {'scope': 'overall_holdout', 'basin_id': 'all', 'name': NULL},
            {'scope': 'per_basin_holdout', 'basin_id': basin_id, 'name': name}
        ]) AS grp,
        target_streamflow_cfs AS o,
        streamflow_cfs AS s
    FROM $sides JOIN basins USING (basin_id)
    WHERE side = 'test'
)
SELECT scope, basin_id, name, n, nse, kge, rmse, mae, r2 FROM $skill
