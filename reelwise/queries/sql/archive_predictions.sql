SELECT
    msg_offset, strftime(arrived_at, 'predictions-%Y.%m.%d') AS index_name, parsed,
    user_id, movie_id, prediction::FLOAT AS prediction, title, genres
FROM {{prediction_messages}}
