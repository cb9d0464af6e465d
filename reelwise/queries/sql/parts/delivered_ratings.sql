SELECT
    TRY_CAST(userid AS BIGINT) AS user_id,
    TRY_CAST(movieid AS BIGINT) AS movie_id,
    TRY_CAST(regexp_extract(rating, '^-?[0-9]+(\.[0-9]+)?$') AS FLOAT) AS rating,
    make_timestamp(TRY_CAST(regexp_extract(epoch_s, '^[0-9]{1,10}$') AS BIGINT) * 1000000) AS rated_at
FROM ratings_csv
WHERE regexp_full_match(userid, '[0-9]{1,18}') AND regexp_full_match(movieid, '[0-9]{1,18}')
