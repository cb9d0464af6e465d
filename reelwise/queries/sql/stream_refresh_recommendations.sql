WITH acted AS (
    SELECT user_id, movie_id FROM {{identified_events}}
), lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank
    FROM {{all_scores}}
    SEMI JOIN acted AS active USING (user_id)
    ANTI JOIN acted USING (user_id, movie_id)
    ANTI JOIN ratings USING (user_id, movie_id)
    QUALIFY rank <= 10
)
SELECT user_id, rank::INT AS rank, movie_id, score::FLOAT AS score FROM lists
