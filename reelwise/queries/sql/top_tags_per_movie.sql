WITH counted AS (
    SELECT movie_id, lower(trim(tag_text, ' ')) AS tag, count(DISTINCT user_id) AS n_users FROM movie_tags GROUP BY 1, 2
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, tag))::INT AS rank, tag, n_users
FROM counted
WHERE tag <> ''
QUALIFY rank <= 10
