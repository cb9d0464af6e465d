SELECT user_id, rank::INT AS rank, movie_id, score::FLOAT AS score FROM {{movie_lists}}
