WITH best AS (
    SELECT * FROM {{all_scores}}
    SEMI JOIN movies USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) = 1
)
SELECT user_id, movie_id, title, score::FLOAT AS score, imdb_id, tmdb_id
FROM best
JOIN movies USING (movie_id)
LEFT JOIN {{delivered_links}} USING (movie_id)
