SELECT CAST(received_at AS DATE) AS arrival_day, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS event_count,
       count(*) FILTER (received_at > ts + INTERVAL 10 MINUTES) AS late_count,
       count(*) FILTER (first_arrival_from_here < received_at) AS overtaken_count,
       count(*) FILTER (seq > 1 AND previous_seq + 1 IS DISTINCT FROM seq) AS after_gap_count
FROM (
  SELECT seq, ts, received_at, count(*) AS copies,
         min(received_at) OVER (PARTITION BY run_id ORDER BY seq DESC) AS first_arrival_from_here,
         lag(seq) OVER (PARTITION BY run_id ORDER BY seq) AS previous_seq
  FROM launcher_events
  GROUP BY run_id, seq, ts, received_at
)
GROUP BY ALL
