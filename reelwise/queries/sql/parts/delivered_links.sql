SELECT
    movie_id,
    TRY_CAST(regexp_extract(fields[2], '^[0-9]{1,18}$') AS BIGINT) AS imdb_id,
    TRY_CAST(regexp_extract(fields[3], '^[0-9]{1,18}$') AS BIGINT) AS tmdb_id
FROM {{catalogue_lines}}
WHERE file = 'links'
