SELECT movie_id, title, genres FROM {{updated_movies}}
