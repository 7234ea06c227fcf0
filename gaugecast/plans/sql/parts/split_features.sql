-- The feature rows of the handed-in panel with their position and side.
WITH features AS (FROM $make_features)
SELECT * FROM $sides
