SELECT *, 'feed' AS source FROM $ingest_discharge
UNION ALL
SELECT *, 'export' AS source FROM $ingest_gauge_files
