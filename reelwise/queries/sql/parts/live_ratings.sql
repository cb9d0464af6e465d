SELECT * FROM {{identified_events}} WHERE event_type = 'rate' AND stars BETWEEN 0.5 AND 5 AND event_time IS NOT NULL
