SELECT
    CASE WHEN n < 5 THEN '1-4' WHEN n < 20 THEN '5-19' WHEN n < 100 THEN '20-99' ELSE '100+' END AS band,
    count(DISTINCT user_id) AS n_users,
    count(*) AS n_ratings,
    count(error) AS n_scored,
    avg(error) AS mean_error,
    sqrt(avg(error * error)) AS rmse
FROM (SELECT user_id, error, count(*) OVER (PARTITION BY user_id) AS n FROM {{scored_ratings}})
GROUP BY band
