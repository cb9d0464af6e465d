SELECT 'user' AS side, id, features, 10 AS model_rank, 'drop' AS cold_start FROM user_factors
UNION ALL
SELECT 'movie', id, features, 10, 'drop' FROM movie_factors
