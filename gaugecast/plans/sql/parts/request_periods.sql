-- Every request with its defaults applied and its period checked.
SELECT
    request_id,
    list_distinct(sites) AS sites,
    coalesce(start_date, '2018-01-01') AS start_text,
    coalesce(end_date, '2023-12-31') AS end_text,
    try_cast(start_text AS DATE) AS first_day,
    try_cast(end_text AS DATE) AS last_day,
    coalesce(
        regexp_full_match(start_text || '/' || end_text, '\d{4}-\d\d-\d\d/\d{4}-\d\d-\d\d')
            AND first_day BETWEEN '0001-01-01' AND last_day,
        false
    ) AS period_ok,
    coalesce(test_fraction, 0.2) > 0 AND coalesce(test_fraction, 0.2) < 1 AS fraction_ok
FROM run_requests
