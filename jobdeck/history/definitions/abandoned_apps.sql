-- uses: launcher_status
SELECT DISTINCT run_id, e.app_id, cluster_id, terminal_state,
       (epoch_us(finished_at) - epoch_us(terminal_at)) / 1e6 AS overrun_seconds
FROM launcher_status JOIN launcher_events e USING (run_id) JOIN cluster_apps a ON a.app_id = e.app_id
WHERE terminal_state <> 'FINISHED' AND e.app_id <> ''
  AND (finished_at IS NULL OR finished_at > terminal_at + INTERVAL 60 SECONDS)
