SELECT id AS movie_id, features::DOUBLE[] AS movie_vector FROM movie_factors
