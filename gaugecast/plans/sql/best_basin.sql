SELECT model_id, basin_id, name, nse, kge
FROM $scores_by_basin
WHERE nse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY nse DESC, basin_id) = 1
