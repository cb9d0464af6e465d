WITH users AS (
    SELECT count(*) AS n_liked, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM ratings
    SEMI JOIN {{user_vectors}} USING (user_id)
    LEFT JOIN {{movie_lists}} USING (user_id, movie_id)
    WHERE rating BETWEEN 4 AND 5
    GROUP BY user_id
)
SELECT
    count(*) AS n_users,
    coalesce(sum(hits), 0)::BIGINT AS n_hits,
    avg(hits / 10) AS precision_at_10,
    avg(hits / n_liked) AS recall_at_10,
    avg(gain / list_sum(list_transform(range(least(10, n_liked)), lambda place: 1 / log2(place + 2)))) AS ndcg_at_10
FROM users
