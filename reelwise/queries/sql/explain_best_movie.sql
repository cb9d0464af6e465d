WITH best AS (
    SELECT user_id, movie_id, title, score::FLOAT AS score
    FROM {{all_scores}}
    JOIN movies USING (movie_id)
    ANTI JOIN ratings USING (user_id, movie_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)
), directions AS (
    SELECT movie_id, title, movie_vector
    FROM {{movie_vectors}}
    JOIN movies USING (movie_id)
    WHERE list_dot_product(movie_vector, movie_vector) > 0
), likes AS (
    SELECT user_id, movie_id AS liked_movie_id, title AS liked_title, movie_vector AS liked_vector
    FROM ratings
    JOIN directions USING (movie_id)
    WHERE rating BETWEEN 4 AND 5
)
SELECT
    user_id, movie_id, best.title, score, liked_movie_id, liked_title,
    list_cosine_similarity(movie_vector, liked_vector) AS similarity
FROM best
LEFT JOIN directions USING (movie_id)
LEFT JOIN likes USING (user_id)
QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC NULLS LAST, liked_movie_id)
