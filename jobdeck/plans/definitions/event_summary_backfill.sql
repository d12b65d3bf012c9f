SELECT CAST(ts AS DATE) AS event_day, event_type, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       sum(value) AS total_value
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
