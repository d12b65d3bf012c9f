-- uses: decided_runs
SELECT *, succeeded / nullif(succeeded + failed, 0) AS success_rate
FROM (
  SELECT CAST(grouping(run_day) + grouping(project) + grouping(job_type) AS INT) AS level, run_day, project, job_type,
         count(*) AS run_count,
         count(*) FILTER (NOT failed) AS succeeded,
         count(*) FILTER (failed) AS failed,
         count(*) FILTER (failed IS NULL) AS "unknown"
  FROM (SELECT *, CAST(started_at AS DATE) AS run_day FROM decided_runs)
  GROUP BY ROLLUP (run_day, project, job_type)
)
WHERE run_count > 0
