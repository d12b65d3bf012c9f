-- uses: run_label
SELECT app_id, last(run_id ORDER BY r.started_at, run_id) AS run_id, count(*) AS candidate_count,
       (epoch_us(a.started_at) - epoch_us(submitted_at)) / 1e6 AS queue_seconds
FROM runs r
JOIN run_label USING (run_id)
JOIN (SELECT DISTINCT * FROM cluster_apps) a ON app_name = label AND a.cluster_id = r.cluster_id
WHERE job_type = 'sql' AND submitted_at BETWEEN r.started_at AND coalesce(ended_at, submitted_at)
GROUP BY ALL
