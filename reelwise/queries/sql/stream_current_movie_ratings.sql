WITH candidates AS (
    SELECT user_id, movie_id, rating, rated_at, false AS is_live FROM {{usable_ratings}}
    UNION ALL
    SELECT user_id, movie_id, stars, event_time, true FROM {{live_ratings}}
), winners AS (
    SELECT * FROM candidates
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, is_live DESC, rating DESC)
)
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM winners GROUP BY movie_id
