WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY msg_offset) AS place, count(*) OVER () AS n_all FROM {{activity}}
), published AS (
    SELECT msg_offset, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])::FLOAT AS prediction
    FROM queue
    JOIN user_factors AS u ON u.id = user_id
    JOIN movie_factors AS m ON m.id = movie_id
    WHERE movie_id IN (SELECT movie_id FROM movies)
)
SELECT
    (place - 1) // ((n_all + 9) // 10) + 1 AS batch_no,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) AS n_messages,
    min(n_all - place) AS n_waiting,
    count(prediction) AS n_published,
    avg(prediction) AS avg_prediction
FROM queue LEFT JOIN published USING (msg_offset)
GROUP BY batch_no
