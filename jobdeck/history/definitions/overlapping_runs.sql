WITH active AS (SELECT *, [project, flow_id, job_id] AS job FROM runs WHERE ended_at > started_at)
SELECT a.run_id, count(*) AS overlap_count,
       sum(epoch_us(least(a.ended_at, b.ended_at)) - epoch_us(greatest(a.started_at, b.started_at))) / 1e6
         AS overlap_seconds
FROM active a JOIN active b ON a.job IS NOT DISTINCT FROM b.job
WHERE a.run_id <> b.run_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY a.run_id
