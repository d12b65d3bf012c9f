-- uses: decided_runs, run_settings
WITH breaks AS (
  SELECT d.run_id, props, lag(d.run_id) OVER job AS good_run_id, lag(props) OVER job AS good_props
  FROM decided_runs d JOIN run_settings s ON s.run_id = d.run_id
  WHERE failed IS NOT NULL AND props IS NOT NULL
  WINDOW job AS (PARTITION BY d.project, d.flow_id, d.job_id ORDER BY d.started_at, d.run_id)
  QUALIFY failed AND NOT lag(failed) OVER job
)
SELECT run_id, prop_key, good_run_id, good_props[prop_key] AS good_value, props[prop_key] AS failed_value
FROM (SELECT *, unnest(list_distinct(map_keys(props) || map_keys(good_props))) AS prop_key FROM breaks)
WHERE prop_key NOT IN ('working.dir', 'passowrd', 'password')
  AND regexp_replace(good_props[prop_key], '\d{4}-\d\d-\d\d', '0000-00-00', 'g')
      IS DISTINCT FROM regexp_replace(props[prop_key], '\d{4}-\d\d-\d\d', '0000-00-00', 'g')
