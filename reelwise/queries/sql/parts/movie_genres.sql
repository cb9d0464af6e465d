SELECT movie_id, title, unnest(genres) AS genre FROM movies
