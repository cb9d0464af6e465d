WITH pauses AS (
    SELECT *, epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) AS pause
    FROM {{identified_events}}
    WHERE event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM pauses
)
SELECT
    user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS n_events, count(DISTINCT movie_id) AS n_movies
FROM numbered
GROUP BY user_id, session_no
