SELECT *, CASE WHEN ended_at IS NULL THEN 'open' ELSE 'ended_late' END AS status
FROM (
  SELECT run_id, min(ts) + INTERVAL 1 HOUR AS deadline,
         min(ts) FILTER (kind = 'state' AND state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST')) AS ended_at
  FROM launcher_events
  GROUP BY run_id
)
WHERE deadline < (SELECT max(ts) FROM launcher_events) AND (ended_at IS NULL OR ended_at > deadline)
