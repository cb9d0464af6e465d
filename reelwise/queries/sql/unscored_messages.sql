WITH screened AS (
    SELECT
        msg_offset,
        CASE
            WHEN NOT parsed THEN 'malformed'
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
            WHEN user_id NOT IN (SELECT id FROM user_factors) THEN 'cold_user'
            WHEN movie_id NOT IN (SELECT id FROM movie_factors) THEN 'cold_movie'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'uncatalogued'
        END AS reason,
        msg_value
    FROM {{activity}}
)
SELECT * FROM screened WHERE reason IS NOT NULL
