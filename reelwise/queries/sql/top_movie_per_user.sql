SELECT user_id, movie_id, prediction::FLOAT AS prediction, title
FROM {{published}} AS published
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY published.prediction DESC, movie_id, msg_offset DESC) = 1
