WITH expired AS (
  SELECT run_id
  FROM runs
  QUALIFY bool_and(coalesce(ended_at < (SELECT max(started_at) FROM runs) - INTERVAL 30 DAYS, false))
          OVER (PARTITION BY exec_id)
), all_rows AS (
  SELECT 'runs' AS table_name, run_id, to_json(t) AS content FROM runs t
  UNION ALL SELECT 'run_props', run_id, to_json(t) FROM run_props t
  UNION ALL SELECT 'launcher_events', run_id, to_json(t) FROM launcher_events t
  UNION ALL SELECT 'job_logs', run_id, to_json(t) FROM job_logs t
)
SELECT table_name, count(content) AS rows_before, count(expired.run_id) AS rows_archived,
       count(content) FILTER (expired.run_id IS NULL) - count(DISTINCT content) FILTER (expired.run_id IS NULL)
         AS repeats_removed,
       count(DISTINCT content) FILTER (expired.run_id IS NULL) AS rows_after
FROM (SELECT unnest(['runs', 'run_props', 'launcher_events', 'job_logs']) AS table_name)
LEFT JOIN all_rows USING (table_name)
LEFT JOIN expired ON expired.run_id = all_rows.run_id
GROUP BY table_name
