WITH lines AS (
    SELECT 'movies' AS table_name, line_text FROM movies_csv
    UNION ALL
    SELECT 'links', line_text FROM links_csv
), decoded AS (
    SELECT
        table_name,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){3}') AS is_record,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', field[2:-2], field)
        ) AS fields,
        list_transform(fields, lambda field: regexp_full_match(field, '[0-9]{1,18}')) AS is_id
    FROM lines
), records AS (
    SELECT
        'ratings' AS table_name, userid, movieid, epoch_s,
        regexp_full_match(rating, '-?[0-9]+(\.[0-9]+)?') AS has_value
    FROM ratings_csv
    UNION ALL
    SELECT 'tags', userid, movieid, epoch_s, tag_text <> '' FROM tags_csv
), outcomes AS (
    SELECT table_name, CASE
        WHEN NOT is_record THEN 'misshapen'
        WHEN NOT is_id[1] THEN 'bad_movie_id'
        WHEN table_name = 'movies' AND fields[2] <> '' AND replace(fields[3], '|', '') <> '' THEN 'complete'
        WHEN table_name = 'links' AND is_id[2] AND is_id[3] THEN 'complete'
        ELSE 'incomplete'
    END AS outcome
    FROM decoded
    UNION ALL
    SELECT table_name, CASE
        WHEN regexp_full_match(userid, '[0-9]{1,18}') IS NOT TRUE THEN 'bad_user_id'
        WHEN regexp_full_match(movieid, '[0-9]{1,18}') IS NOT TRUE THEN 'bad_movie_id'
        WHEN table_name = 'tags' AND has_value IS NOT TRUE THEN 'empty_tag'
        WHEN has_value AND regexp_full_match(epoch_s, '[0-9]{1,10}') THEN 'complete'
        ELSE 'incomplete'
    END
    FROM records
)
SELECT table_name, outcome, count(*) AS n_rows, n_rows / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM outcomes
GROUP BY 1, 2
