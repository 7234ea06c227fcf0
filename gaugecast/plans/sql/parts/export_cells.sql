-- Every field under a heading in the exports; of equal headings, only the leftmost.
WITH files AS (
    SELECT
        file_id,
        [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM gauge_files
), lines AS (
    SELECT
        file_id,
        generate_subscripts(lines, 1) AS line,
        string_split(unnest(lines), chr(9)) AS fields
    FROM files
), headings AS (
    SELECT file_id, heading, min(place) AS place
    FROM (
        SELECT file_id, unnest(fields) AS heading, generate_subscripts(fields, 1) AS place
        FROM lines WHERE line = 1
    )
    GROUP BY ALL
), raw AS (
    SELECT file_id, line, heading, place, fields[place] AS day_text, fields[place] AS value_text
    FROM lines JOIN headings USING (file_id)
)
SELECT * FROM $parsed_text
