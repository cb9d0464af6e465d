WITH delivered AS (
    SELECT
        movie_id,
        fields[2] AS title,
        nullif(list_sort(list_distinct(list_filter(string_split(fields[3], '|'), lambda genre: genre <> ''))), []) AS genres
    FROM {{catalogue_lines}}
    WHERE file = 'movies'
)
SELECT * FROM delivered
UNION ALL
SELECT movie_id, title, genres FROM movies ANTI JOIN delivered USING (movie_id)
