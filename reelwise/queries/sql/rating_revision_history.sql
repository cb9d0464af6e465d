WITH seconds AS (
    SELECT user_id, movie_id, event_time, max(stars)::FLOAT AS rating FROM {{live_ratings}} GROUP BY 1, 2, 3
), changes AS (
    SELECT * FROM seconds
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY event_time)
)
SELECT
    user_id,
    movie_id,
    (row_number() OVER in_order)::INT AS version,
    rating,
    event_time AS valid_from,
    lead(event_time) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY user_id, movie_id ORDER BY event_time)
