WITH errors AS (SELECT model_id, basin_id, date, abs(s - o) AS miss FROM $final_pairs)
SELECT
    a.model_id AS model_a,
    b.model_id AS model_b,
    basin_id,
    count(*) AS common_days,
    sqrt(avg(a.miss ** 2)) AS rmse_a,
    sqrt(avg(b.miss ** 2)) AS rmse_b,
    count(*) FILTER (a.miss < b.miss - 1e-6) AS wins_a,
    count(*) FILTER (b.miss < a.miss - 1e-6) AS wins_b
FROM errors a JOIN errors b USING (basin_id, date)
WHERE a.model_id < b.model_id
GROUP BY ALL
