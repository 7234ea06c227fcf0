SELECT
    model_id,
    CASE
        WHEN NOT coalesce(isfinite(drainage_area_sqmi) AND drainage_area_sqmi > 0, false)
            THEN 'unknown'
        WHEN drainage_area_sqmi < 100 THEN 'small'
        WHEN drainage_area_sqmi < 1000 THEN 'medium'
        ELSE 'large'
    END AS size_class,
    coalesce(nullif(lower(trim(soil_class, ' ')), ''), 'unknown') AS soil,
    count(*) AS basin_count,
    median(nse) AS median_nse,
    count(*) FILTER (nse < -1e-9) AS failing_basins
FROM $series_skill LEFT JOIN catchments USING (basin_id)
WHERE nse IS NOT NULL
GROUP BY ALL
