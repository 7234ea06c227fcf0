SELECT
    model_id,
    basin_id,
    year(date)::INTEGER AS calendar_year,
    count(DISTINCT date) AS covered_days,
    max(o) AS observed_peak,
    max(s) AS simulated_peak,
    first(date ORDER BY o DESC, date) AS observed_date,
    first(date ORDER BY s DESC, date) AS simulated_date,
    (simulated_date - observed_date)::INTEGER AS timing_days,
    CASE WHEN observed_peak > 0 THEN (simulated_peak - observed_peak) / observed_peak END
        AS relative_error
FROM $finite_pairs GROUP BY 1, 2, 3
