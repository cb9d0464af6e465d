SELECT genre, date_trunc('hour', event_time) AS window_start, count(*) AS n_ratings, avg(stars) AS avg_rating
FROM {{live_ratings}}
JOIN {{movie_genres}} USING (movie_id)
GROUP BY 1, 2
