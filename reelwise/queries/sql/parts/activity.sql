-- Every activity message, decoded. Times are UTC.
SELECT
    msg_offset,
    msg_value,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    body IS NOT NULL AS parsed,
    TRY_CAST(regexp_extract(body ->> 'user_id', '^[0-9]{1,18}$') AS BIGINT) AS user_id,
    TRY_CAST(regexp_extract(body ->> 'movie_id', '^[0-9]{1,18}$') AS BIGINT) AS movie_id,
    body ->> 'event_type' AS event_type,
    body ->> 'value' AS event_value,
    TRY_CAST(regexp_extract(body ->> 'value', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS stars,
    try_strptime(
        regexp_extract(body ->> 'timestamp', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
    ) AS event_time
FROM (SELECT *, if(json_type(if(json_valid(msg_value), msg_value, NULL)) = 'OBJECT', msg_value, NULL) AS body FROM activity_topic)
