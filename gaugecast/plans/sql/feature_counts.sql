SELECT count(*) AS row_count, count(DISTINCT basin_id) AS basin_count, 30::BIGINT AS feature_count
FROM $make_features
