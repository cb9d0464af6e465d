SELECT user_id, rank::INT AS rank, movie_id, score::FLOAT AS score
FROM {{movie_lists}}
WHERE user_id = 3 AND user_id IN (SELECT user_id FROM ratings)
