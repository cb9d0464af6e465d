SELECT
    msg_offset, arrived_at::DATE AS index_day, user_id, movie_id, title AS movie_name,
    if(event_type = 'rate', stars::FLOAT, NULL) AS rate,
    if(event_type = 'tag', event_value, NULL) AS tag,
    genres, event_time
FROM {{identified_events}}
JOIN movies USING (movie_id)
WHERE event_type IN ('rate', 'tag')
