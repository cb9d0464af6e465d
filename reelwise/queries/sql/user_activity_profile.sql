WITH actions AS (
    SELECT user_id, rating, NULL AS tag_text, rated_at AS acted_at FROM {{usable_ratings}}
    UNION ALL
    SELECT user_id, NULL, tag_text, make_timestamp(epoch_us(tagged_at)) FROM movie_tags
), favourites AS (
    SELECT user_id, genre AS top_genre
    FROM {{usable_ratings}}
    JOIN {{movie_genres}} USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT
    user_id, count(rating) AS n_ratings, count(tag_text) AS n_tags, avg(rating) AS avg_rating,
    min(acted_at) AS first_active_at, max(acted_at) AS last_active_at, top_genre
FROM actions
LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_genre
