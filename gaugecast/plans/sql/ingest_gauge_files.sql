WITH cells AS (FROM $export_cells),
gauge_days AS (
    SELECT f.basin_id, d.date, first(v.streamflow_cfs ORDER BY f.file_id, d.line) AS streamflow_cfs
    FROM $resolve_file_layouts f
    JOIN cells d ON d.file_id = f.file_id AND d.heading = f.date_column
    JOIN cells v ON v.file_id = f.file_id AND v.heading = f.value_column AND v.line = d.line
    WHERE f.status = 'ok' AND d.line > 1 AND d.date IS NOT NULL
    GROUP BY f.basin_id, d.date
)
SELECT * FROM $repaired_days
