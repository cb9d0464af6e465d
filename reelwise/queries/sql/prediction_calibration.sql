SELECT
    floor(score * 2)::BIGINT AS half_stars,
    count(*) AS n_ratings,
    avg(score) AS avg_score,
    avg(rating) AS avg_rating,
    avg((rating >= 4)::INT) AS liked_share
FROM {{scored_ratings}}
WHERE score IS NOT NULL
GROUP BY half_stars
