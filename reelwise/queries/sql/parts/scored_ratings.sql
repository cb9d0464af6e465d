SELECT *, list_dot_product(user_vector, movie_vector) AS score, score - rating AS error
FROM {{usable_ratings}}
LEFT JOIN {{user_vectors}} USING (user_id)
LEFT JOIN {{movie_vectors}} USING (movie_id)
