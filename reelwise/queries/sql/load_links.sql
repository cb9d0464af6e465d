SELECT movie_id, imdb_id, tmdb_id FROM {{delivered_links}}
