SELECT user_id, movie_id, prediction::FLOAT AS prediction, title, genres, msg_offset, arrived_at
FROM {{published}}
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY user_id, movie_id)
