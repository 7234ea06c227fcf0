SELECT basin_id, seq, date, streamflow_cfs
FROM $readings
WHERE date BETWEEN '2015-01-01' AND '2023-12-31'
