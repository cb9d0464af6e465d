WITH candidates AS (
    SELECT
        'ratings' AS target, user_id, movie_id, '' AS tag_text, rating,
        make_timestamp(epoch_us(rated_at)) AS event_time, false AS is_live
    FROM ratings
    UNION ALL
    SELECT 'tags', user_id, movie_id, tag_text, NULL, make_timestamp(epoch_us(tagged_at)), false FROM movie_tags
    UNION ALL
    SELECT 'ratings', user_id, movie_id, '', stars::FLOAT, event_time, true
    FROM {{identified_events}}
    WHERE event_type = 'rate'
    UNION ALL
    SELECT 'tags', user_id, movie_id, event_value, NULL, event_time, true
    FROM {{identified_events}}
    WHERE event_type = 'tag' AND event_value <> ''
)
SELECT * EXCLUDE (is_live)
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY target, user_id, movie_id, tag_text
    ORDER BY event_time DESC NULLS LAST, is_live DESC, rating DESC NULLS LAST
)
