WITH finite AS (FROM $finite_pairs),
reaching AS (
    SELECT model_id, basin_id, date + unnest(range(30))::INTEGER AS date, o, s FROM finite
), pairs AS (
    SELECT struct_pack(model_id, basin_id, date) AS grp, o, s
    FROM reaching SEMI JOIN finite USING (model_id, basin_id, date)
)
SELECT model_id, basin_id, date, n_finite, nse, rmse, mean_error FROM $skill
