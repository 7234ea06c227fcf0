-- The skill of each group of a relation pairs(grp, o, s), where grp is a struct of key columns.
WITH usable AS (
    SELECT
        grp,
        CASE WHEN isfinite(o) AND isfinite(s) THEN o END AS o,
        CASE WHEN isfinite(o) AND isfinite(s) THEN s END AS s
    FROM pairs
), summaries AS (
    SELECT
        grp,
        count(*) AS n,
        count(o) AS n_finite,
        max(o) > min(o) AS o_varies,
        max(s) > min(s) AS s_varies,
        sqrt(avg((o - s) ** 2)) AS rmse,
        avg(abs(o - s)) AS mae,
        avg(s - o) AS mean_error,
        avg(o) AS mean_observed,
        CASE WHEN o_varies THEN 1 - avg((o - s) ** 2) / var_pop(o) END AS nse,
        CASE WHEN o_varies AND s_varies THEN corr(o, s) END AS correlation,
        CASE WHEN o_varies THEN stddev_pop(s) / stddev_pop(o) END AS variability_ratio,
        CASE WHEN sum(o::DECIMAL(38, 12)) <> 0 THEN avg(s) / avg(o) END AS bias_ratio
    FROM usable GROUP BY grp
)
SELECT
    grp.*,
    * EXCLUDE (grp),
    1 - sqrt((correlation - 1) ** 2 + (variability_ratio - 1) ** 2 + (bias_ratio - 1) ** 2) AS kge,
    CASE WHEN o_varies THEN nse WHEN n_finite > 1 THEN (mae = 0)::DOUBLE END AS r2
FROM summaries
