-- uses: launcher_status
SELECT *, CASE WHEN p95_peak_mb >= 0.9 * requested_mb THEN 'raise'
               WHEN p95_peak_mb <= 0.5 * requested_mb THEN 'lower'
               ELSE 'keep' END AS advice
FROM (
  SELECT project, flow_id, job_id, count(*) AS run_count,
         last(megabytes ORDER BY started_at, run_id) AS requested_mb,
         list(peak_mb ORDER BY peak_mb)[(95 * count(*) + 99) // 100] AS p95_peak_mb
  FROM runs
  JOIN launcher_status USING (run_id)
  JOIN (SELECT DISTINCT app_id, peak_mb FROM cluster_apps WHERE peak_mb IS NOT NULL) USING (app_id)
  JOIN (
    SELECT DISTINCT run_id, TRY_CAST(prop_value[:-2] AS BIGINT) * if(prop_value ILIKE '%g', 1024, 1) AS megabytes
    FROM run_props
    WHERE prop_key = 'sparkconf.executor-memory' AND regexp_full_match(prop_value, '[0-9]{1,9}[MGmg]')
  ) USING (run_id)
  WHERE job_type = 'spark'
  GROUP BY project, flow_id, job_id
)
WHERE run_count >= 5
