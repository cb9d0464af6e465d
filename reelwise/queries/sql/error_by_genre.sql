SELECT genre, count(*) AS n_ratings, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
FROM {{scored_ratings}}
JOIN {{movie_genres}} USING (movie_id)
WHERE error IS NOT NULL
GROUP BY genre
