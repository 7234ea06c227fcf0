WITH measurements AS (
    SELECT day.basin_id, day.date, day.streamflow_cfs, received_at::DATE AS arrived
    FROM $discharge_first_per_day day JOIN gauge_readings USING (seq)
    WHERE day.streamflow_cfs IS NOT NULL AND day.date BETWEEN '2015-01-01' AND '2023-12-31'
)
SELECT
    day.basin_id,
    day.date,
    day.streamflow_cfs AS hindsight_cfs,
    max(known.date) AS known_date,
    arg_max(known.streamflow_cfs, known.date) AS known_cfs,
    (day.date - max(known.date))::INTEGER AS stale_days,
    count(*) FILTER (day.date - known.date BETWEEN 1 AND 30) AS known_days_30d,
    avg(known.streamflow_cfs) FILTER (day.date - known.date BETWEEN 1 AND 30) AS known_mean_30d
FROM $ingest_discharge day
LEFT JOIN measurements known
    ON known.basin_id = day.basin_id AND known.date <= day.date AND known.arrived <= day.date + 1
GROUP BY day.basin_id, day.date, day.streamflow_cfs
