WITH requesters AS (
    SELECT DISTINCT user_id FROM score_requests WHERE user_id IS NOT NULL
), personal AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank
    FROM {{all_scores}}
    SEMI JOIN requesters USING (user_id)
    SEMI JOIN movies USING (movie_id)
    QUALIFY rank <= 10
), popular AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank
    FROM ratings
    SEMI JOIN movies USING (movie_id)
    WHERE rating BETWEEN 4 AND 5
    GROUP BY movie_id
    QUALIFY rank <= 10
)
SELECT user_id, rank::INT AS rank, movie_id, 'model' AS source, score::FLOAT AS score FROM personal
UNION ALL
SELECT user_id, rank::INT, movie_id, 'popular', NULL FROM requesters, popular WHERE user_id NOT IN (SELECT id FROM user_factors)
