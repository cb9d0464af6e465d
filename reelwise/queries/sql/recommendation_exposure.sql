SELECT
    id AS movie_id,
    count(rank) AS n_lists,
    count(*) FILTER (rank = 1) AS n_first,
    avg(rank) AS avg_rank,
    (SELECT count(*) FROM ratings WHERE ratings.movie_id = id) AS n_ratings
FROM movie_factors
LEFT JOIN {{movie_lists}} AS lists ON lists.movie_id = id
GROUP BY id
