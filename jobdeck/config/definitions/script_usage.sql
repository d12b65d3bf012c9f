-- uses: run_settings
SELECT project, script_path, coalesce(version_count, 0) AS version_count, last_uploaded,
       coalesce(run_count, 0) AS run_count, last_used,
       CASE WHEN run_count IS NULL THEN 'unused' WHEN version_count IS NULL THEN 'never_uploaded' ELSE 'in_use' END
         AS status
FROM (
  SELECT project, script_path, count(*) AS version_count, max(uploaded_at) AS last_uploaded
  FROM sql_scripts
  GROUP BY ALL
) FULL JOIN (
  SELECT project, props['script'] AS script_path, count(*) AS run_count, max(started_at) AS last_used
  FROM run_settings
  WHERE job_type = 'sql' AND props['script'] <> ''
  GROUP BY ALL
) USING (project, script_path)
