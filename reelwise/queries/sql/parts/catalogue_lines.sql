-- Per file and movie, the fields of its last well-formed line.
WITH lines AS (
    SELECT 'movies' AS file, * FROM movies_csv
    UNION ALL
    SELECT 'links', * FROM links_csv
), decoded AS (
    SELECT file, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){3}')
)
SELECT file, TRY_CAST(fields[1] AS BIGINT) AS movie_id, arg_max(fields, line_no) AS fields
FROM decoded
WHERE regexp_full_match(fields[1], '[0-9]{1,18}')
GROUP BY 1, 2
