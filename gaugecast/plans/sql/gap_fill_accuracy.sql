WITH measured AS (
    SELECT
        basin_id,
        date,
        streamflow_cfs AS flow,
        date - row_number() OVER (PARTITION BY basin_id ORDER BY date)::INTEGER AS run
    FROM $discharge_first_per_day WHERE streamflow_cfs IS NOT NULL
), before_gap AS (SELECT *, unnest([1, 3, 6, 10, 20]) AS gap_days FROM measured),
pairs AS (
    SELECT
        struct_pack(a.basin_id, gap_days) AS grp,
        hidden.flow AS o,
        a.flow + (b.flow - a.flow) * (hidden.date - a.date) / (b.date - a.date) AS s
    FROM before_gap a
    JOIN measured b ON b.basin_id = a.basin_id AND b.run = a.run AND b.date = a.date + gap_days + 1
    JOIN measured hidden
        ON hidden.basin_id = a.basin_id AND hidden.date = a.date + (gap_days + 1) // 2
)
SELECT basin_id, gap_days, n, nse, rmse, mae FROM $skill
