WITH headings AS (
    SELECT
        file_id,
        heading,
        place,
        max(line) - 1 AS line_count,
        list_position(['datetime', 'dateTime', 'Date', 'date', 'index'], heading) AS preference,
        bool_and(date IS NOT NULL) FILTER (line > 1 AND day_text <> '') AS holds_dates
    FROM $export_cells GROUP BY file_id, heading, place
), layouts AS (
    SELECT
        file_id,
        basin_id,
        coalesce(arg_min(heading, preference), arg_min(heading, place) FILTER (holds_dates))
            AS date_column,
        first(heading ORDER BY NOT contains(lower(heading), 'mean'), place)
            FILTER (contains(heading, '00060') AND NOT ends_with(heading, '_cd')) AS value_column,
        coalesce(max(line_count), 0) AS data_lines
    FROM gauge_files LEFT JOIN headings USING (file_id) GROUP BY file_id, basin_id
)
SELECT
    *,
    CASE
        WHEN data_lines = 0 THEN 'empty'
        WHEN date_column IS NULL THEN 'no_date_column'
        WHEN value_column IS NULL THEN 'no_value_column'
        ELSE 'ok'
    END AS status
FROM layouts
