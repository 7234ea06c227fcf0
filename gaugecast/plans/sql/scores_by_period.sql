WITH labelled AS (
    SELECT
        *,
        unnest([strftime(date, '%Y'), 'all']) AS year_label,
        CASE
            WHEN month(date) IN (12, 1, 2) THEN 'DJF'
            WHEN month(date) IN (3, 4, 5) THEN 'MAM'
            WHEN month(date) IN (6, 7, 8) THEN 'JJA'
            ELSE 'SON'
        END AS own_season
    FROM forecast_pairs
), pairs AS (
    SELECT
        struct_pack(model_id, year_label, season := unnest([own_season, 'all'])) AS grp,
        observed_cfs AS o,
        simulated_cfs AS s
    FROM labelled
)
SELECT model_id, year_label, season, n, n_finite, nse, kge, rmse, mae, r2 FROM $skill
