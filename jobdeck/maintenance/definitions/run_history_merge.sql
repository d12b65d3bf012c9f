-- uses: launcher_status
SELECT run_id, CAST(started_at AS DATE) AS run_day, project, count(DISTINCT seq) AS event_count,
       arg_max(state, seq) FILTER (kind = 'state') AS last_state, s.app_id, terminal_state, terminal_at
FROM runs LEFT JOIN launcher_status s USING (run_id) LEFT JOIN launcher_events USING (run_id)
WHERE job_type = 'spark'
GROUP BY ALL
