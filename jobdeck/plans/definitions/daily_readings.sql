SELECT CAST(ts + INTERVAL 9 HOURS AS DATE) AS local_day, count(*) AS event_count,
       count(*) - count(reading) AS unreadable_count, count(*) FILTER (reading >= 50) AS high_count,
       sum(value / nullif(reading, 0)) AS ratio_sum
FROM (
  SELECT *, CASE WHEN event_type IS DISTINCT FROM 'error' AND json_valid(props)
                 THEN json_extract_string(props, '$.k') END AS text,
         CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(text AS DOUBLE) END AS reading
  FROM events
)
GROUP BY ALL
