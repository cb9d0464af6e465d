SELECT msg_offset, parsed, user_id, movie_id, event_type, event_value, event_time FROM {{activity}}
