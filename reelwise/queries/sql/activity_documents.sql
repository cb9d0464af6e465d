SELECT
    user_id, movie_id, title AS movie_name, rating AS rate, tag_text AS tag, genres,
    make_timestamp(epoch_us(rated_at)) AS "timestamp"
FROM ratings
JOIN movies USING (movie_id)
LEFT JOIN movie_tags USING (user_id, movie_id)
