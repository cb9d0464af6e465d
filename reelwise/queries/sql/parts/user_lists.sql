SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id) AS rank, user_id, score
FROM {{all_scores}}
QUALIFY rank <= 10
