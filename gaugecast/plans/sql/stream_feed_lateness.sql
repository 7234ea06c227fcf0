SELECT
    basin_id,
    date_trunc('month', received_at)::DATE AS received_month,
    count(*) AS readings,
    count(*) - count(date) AS undated,
    count(*) FILTER (received_at::DATE - date > 1) AS late_readings,
    max(received_at::DATE - date)::INTEGER AS max_delay_days
FROM $readings GROUP BY ALL
