WITH latest AS (
    SELECT user_id, movie_id, arg_max(prediction, msg_offset)::FLOAT AS prediction FROM {{published}} GROUP BY 1, 2
), shifts AS (
    SELECT movie_id, abs(list_dot_product(user_vector, movie_vector) - prediction) AS shift
    FROM latest
    JOIN {{user_vectors}} USING (user_id)
    JOIN {{movie_vectors}} USING (movie_id)
)
SELECT movie_id, count(*) AS n_pairs, avg(shift) AS avg_abs_shift, max(shift) AS max_abs_shift FROM shifts GROUP BY movie_id
