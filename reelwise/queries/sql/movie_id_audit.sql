WITH audit AS (
    SELECT
        movie_id,
        coalesce(rated.n, 0) AS n_ratings,
        coalesce(tagged.n, 0) AS n_tags,
        movies.movie_id IS NOT NULL AS in_catalog,
        links.movie_id IS NOT NULL AS in_links,
        movie_vector IS NOT NULL AS in_model
    FROM (SELECT movie_id, count(*) AS n FROM ratings GROUP BY 1) AS rated
    FULL JOIN (SELECT movie_id, count(*) AS n FROM movie_tags GROUP BY 1) AS tagged USING (movie_id)
    FULL JOIN movies USING (movie_id)
    FULL JOIN {{delivered_links}} AS links USING (movie_id)
    FULL JOIN {{movie_vectors}} USING (movie_id)
)
SELECT * FROM audit WHERE NOT in_catalog OR NOT in_links OR NOT in_model OR (n_ratings = 0 AND n_tags = 0)
