-- The rows of a relation unrepaired, with missing rain as 0 and temperature interpolated by row.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY date) AS step FROM unrepaired
), known AS (FROM numbered WHERE air_temp_c IS NOT NULL)
SELECT
    c.series,
    c.date,
    c.streamflow_cfs,
    coalesce(c.precip_in, 0) AS precip_in,
    coalesce(
        c.air_temp_c,
        a.air_temp_c + (b.air_temp_c - a.air_temp_c) * (c.step - a.step) / (b.step - a.step),
        a.air_temp_c,
        b.air_temp_c
    ) AS air_temp_c,
    c.precip_in IS NULL AS precip_filled,
    c.air_temp_c IS NULL AND coalesce(a.step, b.step) IS NOT NULL AS temp_filled
FROM numbered c
ASOF LEFT JOIN known a ON a.series = c.series AND a.step <= c.step
ASOF LEFT JOIN known b ON b.series = c.series AND b.step >= c.step
