SELECT
    genre,
    TRY_CAST(regexp_extract(title, '\(([0-9]{3})[0-9]\) *$', 1) AS INTEGER) * 10 AS decade,
    count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT movie_id) FILTER (rating IS NOT NULL) AS n_rated_movies,
    count(rating) AS n_ratings,
    avg(rating) AS avg_rating
FROM {{movie_genres}}
LEFT JOIN {{usable_ratings}} USING (movie_id)
GROUP BY 1, 2
