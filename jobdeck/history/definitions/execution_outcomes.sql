-- uses: decided_runs
SELECT exec_id, count(*) AS run_count, count(DISTINCT job_id) AS job_count,
       count(*) FILTER (is_last AND failed) AS failed_jobs,
       CASE WHEN bool_or(is_last AND failed) THEN 'failed'
            WHEN bool_or(is_last AND failed IS NULL) THEN 'unknown'
            ELSE 'succeeded' END AS outcome,
       first(job_id ORDER BY started_at, run_id) FILTER (is_last AND failed) AS first_failed_job,
       min(started_at) AS started_at,
       CASE WHEN count(ended_at) = count(*) THEN max(ended_at) END AS ended_at
FROM (
  SELECT *, row_number() OVER chain = 1 AS is_last
  FROM decided_runs
  WINDOW chain AS (PARTITION BY exec_id, job_id ORDER BY attempt DESC, started_at DESC, run_id DESC)
)
GROUP BY exec_id
