WITH split AS (
    SELECT *, if(('0x' || md5('42|' || user_id || '|' || movie_id)[:8])::BIGINT % 100 < 80, rating, NULL) AS trained
    FROM {{usable_ratings}}
), held_out AS (
    SELECT
        rating,
        avg(trained) OVER () AS global_mean,
        avg(trained) OVER (PARTITION BY user_id) AS user_mean,
        avg(trained) OVER (PARTITION BY movie_id) AS movie_mean
    FROM split
    QUALIFY trained IS NULL
)
SELECT 'global_mean' AS baseline, count(*) AS n_test, 0::BIGINT AS n_fallback, sqrt(avg((global_mean - rating) ^ 2)) AS rmse
FROM held_out
UNION ALL
SELECT 'user_mean', count(*), count(*) - count(user_mean), sqrt(avg((coalesce(user_mean, global_mean) - rating) ^ 2))
FROM held_out
UNION ALL
SELECT 'movie_mean', count(*), count(*) - count(movie_mean), sqrt(avg((coalesce(movie_mean, global_mean) - rating) ^ 2))
FROM held_out
