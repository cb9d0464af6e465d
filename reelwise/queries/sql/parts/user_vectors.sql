SELECT id AS user_id, features::DOUBLE[] AS user_vector FROM user_factors
