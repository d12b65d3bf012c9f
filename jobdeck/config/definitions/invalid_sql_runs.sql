-- uses: run_settings
SELECT run_id, CASE WHEN props['query'] <> '' THEN 'both' ELSE 'neither' END AS reason
FROM run_settings
WHERE job_type = 'sql' AND (coalesce(props['query'], '') = '') = (coalesce(props['script'], '') = '')
