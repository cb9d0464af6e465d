WITH vectors AS (
    SELECT *, sqrt(list_dot_product(movie_vector, movie_vector)) AS norm FROM {{movie_vectors}} WHERE norm > 0
), ranked AS (
    SELECT
        a.movie_id,
        b.movie_id AS similar_movie_id,
        list_dot_product(a.movie_vector, b.movie_vector) / (a.norm * b.norm) AS similarity,
        row_number() OVER (PARTITION BY a.movie_id ORDER BY round(similarity, 9) DESC, b.movie_id) AS rank
    FROM vectors AS a
    JOIN vectors AS b ON a.movie_id <> b.movie_id
    QUALIFY rank <= 10
)
SELECT movie_id, rank::INT AS rank, similar_movie_id, similarity FROM ranked
