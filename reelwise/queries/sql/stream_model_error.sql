WITH errors AS (
    SELECT event_time::DATE AS event_day, list_dot_product(user_vector, movie_vector) - stars AS error
    FROM {{live_ratings}}
    LEFT JOIN {{user_vectors}} USING (user_id)
    LEFT JOIN {{movie_vectors}} USING (movie_id)
)
SELECT event_day, count(*) AS n_events, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM errors
GROUP BY event_day
