SELECT user_id, movie_id, rating::DOUBLE AS rating, make_timestamp(epoch_us(rated_at)) AS rated_at
FROM ratings
WHERE rating BETWEEN 0.5 AND 5
