SELECT
    user_id,
    movie_id,
    list_dot_product(user_vector, movie_vector)::FLOAT AS prediction,
    CASE
        WHEN user_vector IS NULL AND movie_vector IS NULL THEN 'cold_both'
        WHEN user_vector IS NULL THEN 'cold_user'
        WHEN movie_vector IS NULL THEN 'cold_movie'
        ELSE 'scored'
    END AS status
FROM score_requests
LEFT JOIN {{user_vectors}} USING (user_id)
LEFT JOIN {{movie_vectors}} USING (movie_id)
