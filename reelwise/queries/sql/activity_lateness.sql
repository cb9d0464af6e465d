SELECT
    arrived_at::DATE AS arrival_day,
    CASE
        WHEN delay < 0 THEN 'ahead'
        WHEN delay <= 60 THEN 'minute'
        WHEN delay <= 3600 THEN 'hour'
        WHEN delay <= 86400 THEN 'day'
        ELSE 'older'
    END AS band,
    count(*) AS n_events,
    max(delay) AS max_delay_s
FROM (SELECT *, (floor(epoch(arrived_at)) - epoch(event_time))::BIGINT AS delay FROM {{identified_events}})
WHERE event_time IS NOT NULL
GROUP BY 1, 2
