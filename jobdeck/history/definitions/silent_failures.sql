-- uses: run_outcome
SELECT r.run_id, r.exec_id, app_id, final_status, count(DISTINCT d.run_id) AS dependent_runs
FROM runs r
JOIN run_outcome o ON o.run_id = r.run_id
LEFT JOIN flow_edges e ON e.project = r.project AND e.flow_id = r.flow_id AND e.depends_on = r.job_id
LEFT JOIN runs d ON d.exec_id = r.exec_id AND d.job_id = e.job_id AND d.started_at > r.started_at
WHERE terminal_state = 'FINISHED' AND final_status IN ('FAILED', 'KILLED')
GROUP BY ALL
