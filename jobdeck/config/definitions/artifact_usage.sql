SELECT project, kind, trim(piece, ' ') AS path, count(DISTINCT run_id) AS run_count,
       count(DISTINCT [flow_id, job_id]) AS job_count, min(started_at) AS first_used, max(started_at) AS last_used
FROM runs JOIN (
  SELECT run_id, 'jar' AS kind, prop_value AS piece FROM run_props WHERE prop_key = 'spark.jar'
  UNION ALL
  SELECT run_id, if(prop_key = 'spark.files', 'file', 'classpath'), unnest(string_split(prop_value, ','))
  FROM run_props
  WHERE prop_key IN ('spark.files', 'classpath', 'global.classpaths')
) USING (run_id)
WHERE trim(piece, ' ') <> ''
GROUP BY ALL
