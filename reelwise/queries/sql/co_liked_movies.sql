WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n_fans FROM ratings WHERE rating BETWEEN 4 AND 5
), shared AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_both, n_both / (a.n_fans + b.n_fans - n_both) AS jaccard
    FROM likes AS a
    JOIN likes AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_fans, b.n_fans
    HAVING n_both >= 2
)
SELECT
    movie_id,
    (row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_movie_id))::INT AS rank,
    other_movie_id, n_both, jaccard
FROM shared
QUALIFY rank <= 10
