SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank, movie_id, score
FROM {{all_scores}}
QUALIFY rank <= 10
