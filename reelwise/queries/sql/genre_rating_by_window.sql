SELECT genre, date_trunc('month', rated_at)::DATE AS month_start, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM {{usable_ratings}}
JOIN {{movie_genres}} USING (movie_id)
WHERE rated_at IS NOT NULL
GROUP BY 1, 2
