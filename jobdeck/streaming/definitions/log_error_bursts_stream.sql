-- uses: log_lines
WITH problems AS (
  SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY run_id ORDER BY logged_at) + INTERVAL 60 SECONDS AS opens
  FROM (SELECT DISTINCT * FROM log_lines WHERE level IN ('WARN', 'ERROR'))
)
SELECT run_id, min(logged_at) AS began_at, max(logged_at) AS last_at, count(*) AS line_count,
       count(*) FILTER (level = 'ERROR') AS error_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY logged_at) AS burst FROM problems)
GROUP BY run_id, burst
HAVING count(*) >= 5
