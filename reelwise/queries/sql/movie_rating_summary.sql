WITH rated AS (
    SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating, median(rating) AS median_rating, max(rated_at) AS last_rated_at
    FROM {{usable_ratings}}
    GROUP BY movie_id
), tagged AS (
    SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users FROM movie_tags GROUP BY movie_id
)
SELECT
    movie_id, title, coalesce(rated.n, 0) AS n_ratings, avg_rating, median_rating, last_rated_at,
    coalesce(tagged.n, 0) AS n_tags, coalesce(n_users, 0) AS n_taggers
FROM movies
LEFT JOIN rated USING (movie_id)
LEFT JOIN tagged USING (movie_id)
