-- Every prediction message, decoded. Times are UTC.
SELECT
    msg_offset,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    body IS NOT NULL AS parsed,
    if(json_type(body, '$.user_id') LIKE '%BIGINT', TRY_CAST(body ->> 'user_id' AS BIGINT), NULL) AS user_id,
    if(json_type(body, '$.movie_id') LIKE '%BIGINT', TRY_CAST(body ->> 'movie_id' AS BIGINT), NULL) AS movie_id,
    if(
        json_type(body, '$.prediction') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(body ->> 'prediction' AS DOUBLE), NULL
    ) AS prediction,
    if(json_type(body, '$.title') = 'VARCHAR', body ->> 'title', NULL) AS title,
    if(
        json_type(body, '$.genres') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(body, '$.genres[*]')),
        json_extract_string(body, '$.genres[*]'),
        NULL
    ) AS genres
FROM (SELECT *, if(json_type(if(json_valid(msg_value), msg_value, NULL)) = 'OBJECT', msg_value, NULL) AS body FROM prediction_topic)
