SELECT
    rated.msg_offset AS rating_offset, served.msg_offset AS prediction_offset,
    user_id, movie_id, stars::FLOAT AS rating, prediction::FLOAT AS prediction
FROM {{live_ratings}} AS rated
JOIN {{published}} AS served USING (user_id, movie_id)
WHERE served.arrived_at BETWEEN rated.arrived_at - INTERVAL 24 HOUR AND rated.arrived_at
QUALIFY served.msg_offset = max(served.msg_offset) OVER (PARTITION BY rated.msg_offset)
