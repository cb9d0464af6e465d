WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n_fans FROM ratings WHERE rating BETWEEN 4 AND 5
), shared AS (
    SELECT a.movie_id AS liked_id, b.movie_id, count(*) / (a.n_fans + b.n_fans - count(*)) AS similarity
    FROM likes AS a
    JOIN likes AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    WHERE b.movie_id IN (SELECT movie_id FROM movies)
    GROUP BY a.movie_id, b.movie_id, a.n_fans, b.n_fans
    HAVING count(*) >= 2
), neighbours AS (
    SELECT * FROM shared QUALIFY row_number() OVER (PARTITION BY liked_id ORDER BY similarity DESC, movie_id) <= 10
), candidates AS (
    SELECT user_id, neighbours.movie_id, sum(similarity) AS score, count(*) AS n_liked
    FROM likes JOIN neighbours ON likes.movie_id = liked_id
    GROUP BY ALL
)
SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT AS rank,
    movie_id, title, score, n_liked
FROM candidates JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
