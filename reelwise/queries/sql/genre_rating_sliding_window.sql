WITH placed AS (
    SELECT genre, rating, floor(epoch(rated_at) / 604800)::BIGINT - unnest([0, 1, 2, 3]) AS first_week
    FROM {{usable_ratings}}
    JOIN {{movie_genres}} USING (movie_id)
    WHERE rated_at IS NOT NULL
)
SELECT
    genre,
    make_timestamp(first_week * 604800 * 1000000) AS window_start,
    make_timestamp((first_week + 4) * 604800 * 1000000) AS window_end,
    count(*) AS n_ratings,
    avg(rating) AS avg_rating
FROM placed
GROUP BY genre, first_week
