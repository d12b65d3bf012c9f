-- uses: decided_runs, flow_walks
SELECT r.run_id, r.exec_id, count(d.job_id) AS descendant_count, count(d.job_id) - count(s.job_id) AS blocked_count,
       coalesce(max(hops), 0) AS max_hops
FROM (SELECT * FROM decided_runs QUALIFY attempt = max(attempt) OVER (PARTITION BY exec_id, job_id)) r
LEFT JOIN (
  SELECT project, flow_id, job_id, depends_on, min(hops) AS hops FROM flow_walks WHERE job_id <> depends_on GROUP BY ALL
) d ON d.project = r.project AND d.flow_id = r.flow_id AND d.depends_on = r.job_id
LEFT JOIN (SELECT DISTINCT exec_id, job_id FROM runs) s ON s.exec_id = r.exec_id AND s.job_id = d.job_id
WHERE failed
GROUP BY r.run_id, r.exec_id
