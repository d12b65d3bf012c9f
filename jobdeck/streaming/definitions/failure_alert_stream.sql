SELECT *, failure_count / ending_count AS failure_rate,
       failure_count >= 3 AND 2 * failure_count >= ending_count AS alert
FROM (
  SELECT cluster_id, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(back) AS window_start,
         count(*) AS ending_count, count(*) FILTER (state <> 'FINISHED') AS failure_count
  FROM (SELECT DISTINCT *, unnest([0, 15, 30, 45]) AS back FROM launcher_events) LEFT JOIN runs USING (run_id)
  WHERE kind = 'state' AND state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST')
  GROUP BY ALL
)
