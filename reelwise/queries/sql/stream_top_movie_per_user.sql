SELECT user_id, movie_id, latest::FLOAT AS prediction, count(*) OVER (PARTITION BY user_id) AS n_movies
FROM (SELECT user_id, movie_id, arg_max(prediction, msg_offset) AS latest FROM {{published}} GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY latest DESC, movie_id) = 1
