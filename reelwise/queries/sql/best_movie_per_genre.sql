SELECT user_id, genre, movie_id, score::FLOAT AS score
FROM {{all_scores}} AS scores
JOIN {{movie_genres}} USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY user_id, genre ORDER BY scores.score DESC, movie_id) = 1
