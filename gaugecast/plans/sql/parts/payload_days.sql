-- Every payload with its status, and one row per date that it names.
WITH documents AS (
    SELECT payload_id, payload AS value
    FROM weather_payloads
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), properties AS (
    SELECT payload_id, arg_max_null(m.value, m.id) AS value
    FROM documents d, json_each(d.value) m WHERE m.key = 'properties' GROUP BY ALL
), parameters AS (
    SELECT payload_id, arg_max_null(m.value, m.id) AS value
    FROM properties p, json_each(p.value) m WHERE m.key = 'parameter' GROUP BY ALL
), series AS (
    SELECT payload_id, m.key AS name, arg_max_null(m.value, m.id) AS value
    FROM parameters p, json_each(p.value) m WHERE m.key IN ('PRECTOTCORR', 'T2M')
    GROUP BY payload_id, m.key HAVING arg_max(m.type, m.id) = 'OBJECT'
), entries AS (
    SELECT
        payload_id,
        name,
        m.key,
        arg_max_null(
            CASE WHEN m.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(m.value AS DOUBLE)
                WHEN m.type <> 'NULL' THEN 'NaN'::DOUBLE END,
            m.id
        ) AS number
    FROM series s, json_each(s.value) m GROUP BY ALL
), aligned AS (
    SELECT
        payload_id,
        CASE WHEN regexp_full_match(key, '\d{8}') AND left(key, 4) <> '0000'
            THEN try_strptime(key, '%Y%m%d')::DATE END AS date,
        nullif(max(number) FILTER (name = 'PRECTOTCORR'), -999) / 25.4::DOUBLE AS precip_in,
        nullif(max(number) FILTER (name = 'T2M'), -999) AS air_temp_c
    FROM entries GROUP BY payload_id, key
), statuses AS (
    SELECT
        payload_id,
        basin_id,
        CASE
            WHEN payload_id NOT IN (SELECT payload_id FROM documents) THEN 'unreadable'
            WHEN payload_id NOT IN (SELECT payload_id FROM series GROUP BY 1 HAVING count(*) = 2)
                THEN 'missing_parameter'
            WHEN payload_id IN (SELECT payload_id FROM aligned WHERE date IS NULL) THEN 'bad_date'
            WHEN payload_id IN (SELECT payload_id FROM entries WHERE NOT isfinite(number))
                THEN 'bad_value'
            ELSE 'ok'
        END AS status
    FROM weather_payloads
)
SELECT * FROM statuses LEFT JOIN aligned USING (payload_id)
