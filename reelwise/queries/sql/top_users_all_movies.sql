SELECT movie_id, rank::INT AS rank, user_id, score::FLOAT AS score FROM {{user_lists}}
