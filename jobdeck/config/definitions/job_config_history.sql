WITH numbered AS (
  SELECT *, row_number() OVER job AS place, lead(started_at) OVER job AS next_started_at
  FROM runs
  WHERE run_id IN (SELECT run_id FROM run_props)
  WINDOW job AS (PARTITION BY project, flow_id, job_id ORDER BY started_at, run_id)
), settings AS (
  SELECT *, place - row_number() OVER same_value AS stretch
  FROM numbered JOIN (SELECT DISTINCT * FROM run_props) USING (run_id)
  WHERE prop_key NOT IN ('working.dir', 'passowrd', 'password')
  WINDOW same_value AS (PARTITION BY project, flow_id, job_id, prop_key, prop_value ORDER BY place)
)
SELECT arg_min(run_id, place) AS first_run_id, prop_key, project, flow_id, job_id, prop_value,
       min(started_at) AS valid_from, last(next_started_at ORDER BY place) AS valid_to, count(*) AS run_count
FROM settings
GROUP BY project, flow_id, job_id, prop_key, prop_value, stretch
