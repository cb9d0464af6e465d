SELECT * FROM {{activity}} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
