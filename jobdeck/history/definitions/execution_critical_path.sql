WITH RECURSIVE predecessors AS (
  SELECT r.run_id, last(c.run_id ORDER BY c.ended_at, c.run_id) AS predecessor, max(c.ended_at) AS ready_at
  FROM runs r JOIN runs c ON c.exec_id = r.exec_id AND c.started_at < r.started_at
  WHERE c.job_id = r.job_id OR EXISTS (
    SELECT 1 FROM flow_edges e
    WHERE e.project = r.project AND e.flow_id = r.flow_id AND e.job_id = r.job_id AND e.depends_on = c.job_id
  )
  GROUP BY r.run_id
), chain AS (
  SELECT last(run_id ORDER BY ended_at, run_id) AS run_id FROM runs GROUP BY exec_id HAVING count(ended_at) = count(*)
  UNION ALL
  SELECT predecessor FROM chain JOIN predecessors USING (run_id)
)
SELECT exec_id, CAST(row_number() OVER (PARTITION BY exec_id ORDER BY started_at) AS INT) AS step, run_id, job_id,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS run_seconds,
       (epoch_us(started_at) - epoch_us(ready_at)) / 1e6 AS wait_seconds
FROM chain JOIN runs USING (run_id) LEFT JOIN predecessors USING (run_id)
