CREATE TABLE IF NOT EXISTS event_summary (
  event_type STRING, event_count BIGINT, user_count BIGINT, total_value DOUBLE, event_day DATE
) USING parquet PARTITIONED BY (event_day) LOCATION 'event_summary';

INSERT OVERWRITE TABLE event_summary PARTITION (event_day)
SELECT event_type, count(*), count(DISTINCT user_id), sum(value), CAST(ts AS DATE)
FROM events
WHERE ts >= TIMESTAMP_NTZ '${first_day}' AND ts < TIMESTAMP_NTZ '${last_day}' + INTERVAL 1 DAY
GROUP BY event_type, CAST(ts AS DATE);
