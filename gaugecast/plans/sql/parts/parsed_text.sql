-- Adds date and streamflow_cfs to a relation raw(day_text, value_text).
SELECT
    *,
    CASE WHEN regexp_full_match(left(trim(day_text, ' '), 11), '\d{4}-\d\d-\d\d[ T]?')
            AND left(trim(day_text, ' '), 4) <> '0000'
        THEN try_cast(left(trim(day_text, ' '), 10) AS DATE) END AS date,
    CASE WHEN regexp_full_match(trim(value_text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(value_text AS DOUBLE))
        THEN try_cast(value_text AS DOUBLE) END AS streamflow_cfs
FROM raw
