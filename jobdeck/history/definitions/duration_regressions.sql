SELECT run_id, project, flow_id, job_id, micros / 1e6 AS seconds, baseline / 1e6 AS baseline_seconds,
       micros / baseline AS ratio
FROM (
  SELECT *, median(micros) OVER recent AS baseline, count(*) OVER recent AS known
  FROM (SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros FROM runs WHERE ended_at > started_at)
  WINDOW recent AS (
    PARTITION BY project, flow_id, job_id ORDER BY started_at, run_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
  )
)
WHERE known >= 5 AND micros > 2 * baseline AND micros > baseline + 60e6
