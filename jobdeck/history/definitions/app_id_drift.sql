-- uses: launcher_status
SELECT DISTINCT run_id, seq, s.app_id AS first_app_id, e.app_id
FROM launcher_events e JOIN launcher_status s USING (run_id)
WHERE kind = 'info' AND e.app_id <> '' AND e.app_id <> s.app_id
