WITH delivered AS (
    SELECT user_id, movie_id, rating AS new_rating, rated_at AS new_rated_at
    FROM {{delivered_ratings}}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST) = 1
), kept AS (
    SELECT user_id, movie_id, rating AS old_rating, make_timestamp(epoch_us(rated_at)) AS old_rated_at, true AS is_stored
    FROM ratings
)
SELECT
    user_id,
    movie_id,
    CASE
        WHEN is_stored IS NULL THEN 'insert'
        WHEN old_rated_at > coalesce(new_rated_at, '-infinity') THEN 'stale'
        WHEN old_rated_at IS NOT DISTINCT FROM new_rated_at AND old_rating IS NOT DISTINCT FROM new_rating THEN 'unchanged'
        ELSE 'update'
    END AS action,
    old_rating, new_rating, old_rated_at, new_rated_at
FROM delivered
LEFT JOIN kept USING (user_id, movie_id)
