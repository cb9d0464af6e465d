SELECT * FROM {{prediction_messages}} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(prediction)
