WITH voices AS (
    SELECT movie_id, event_time::DATE AS event_day, user_id, avg(stars) AS stars FROM {{live_ratings}} GROUP BY ALL
), days AS (
    SELECT movie_id, event_day, count(*) AS n_raters, avg(stars) AS live_avg FROM voices GROUP BY ALL
), usual AS (
    SELECT movie_id, avg(rating) AS stored_avg, greatest(stddev_pop(rating), 0.25) AS spread
    FROM {{usable_ratings}}
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT movie_id, event_day, n_raters, live_avg, stored_avg, (live_avg - stored_avg) * sqrt(n_raters) / spread AS z_score
FROM days
JOIN usual USING (movie_id)
WHERE n_raters >= 5 AND abs(z_score) >= 3
