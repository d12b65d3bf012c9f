-- uses: decided_runs
WITH numbered AS (
  SELECT *, count(*) FILTER (NOT failed) OVER job AS successes,
         lead(run_id) OVER job AS next_run_id, lead(started_at) OVER job AS next_started_at
  FROM decided_runs
  WHERE failed IS NOT NULL
  WINDOW job AS (PARTITION BY project, flow_id, job_id ORDER BY started_at, run_id)
)
SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id, project, flow_id, job_id,
       min(started_at) AS began_at, count(*) AS failed_runs,
       last(next_run_id ORDER BY started_at, run_id) AS recovery_run_id,
       (epoch_us(last(next_started_at ORDER BY started_at, run_id)) - epoch_us(min(started_at))) / 1e6
         AS recovery_seconds
FROM numbered
WHERE failed
GROUP BY project, flow_id, job_id, successes
