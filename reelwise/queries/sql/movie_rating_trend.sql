WITH monthly AS (
    SELECT movie_id, date_trunc('month', rated_at)::DATE AS month_start, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM {{usable_ratings}}
    WHERE rated_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    lag(month_start) OVER so_far AS previous_month,
    avg_rating - lag(avg_rating) OVER so_far AS avg_change,
    sum(avg_rating * n_ratings) OVER so_far / sum(n_ratings) OVER so_far AS running_avg
FROM monthly
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)
