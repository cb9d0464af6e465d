-- Brute force, to check the ranker on small data.
SELECT user_id, movie_id, list_dot_product(user_vector, movie_vector) AS score FROM {{user_vectors}}, {{movie_vectors}}
