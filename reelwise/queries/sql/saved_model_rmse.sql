SELECT
    count(*) AS n_ratings,
    count(*) - count(user_vector) AS n_cold_user,
    count(*) - count(movie_vector) AS n_cold_movie,
    count(error) AS n_scored,
    sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae
FROM {{scored_ratings}}
