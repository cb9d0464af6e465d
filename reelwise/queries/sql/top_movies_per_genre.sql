SELECT
    genre,
    (row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, n_ratings DESC, movie_id))::INT AS rank,
    movie_id, title, n_ratings, avg_rating
FROM (SELECT movie_id, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating FROM {{usable_ratings}} GROUP BY 1)
JOIN {{movie_genres}} USING (movie_id)
WHERE n_ratings >= 20
QUALIFY rank <= 10
