WITH placed AS (
    SELECT movie_id, stars, floor(epoch(event_time) / 21600)::BIGINT - unnest([0, 1, 2, 3]) AS first_step
    FROM {{live_ratings}}
    WHERE arrived_at <= event_time + INTERVAL 24 HOUR
)
SELECT
    make_timestamp(first_step * 21600 * 1000000) AS window_start,
    (row_number() OVER (PARTITION BY first_step ORDER BY count(*) DESC, movie_id))::INT AS rank,
    movie_id,
    count(*) AS n_ratings,
    avg(stars) AS avg_rating
FROM placed
GROUP BY first_step, movie_id
QUALIFY rank <= 10
