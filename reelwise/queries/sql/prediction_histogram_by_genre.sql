SELECT genre, half_stars, count(*) AS n_predictions, count(*) / sum(count(*)) OVER (PARTITION BY genre) AS genre_share
FROM (SELECT unnest(list_distinct(genres)) AS genre, floor(prediction * 2)::BIGINT AS half_stars FROM {{published}})
GROUP BY genre, half_stars
