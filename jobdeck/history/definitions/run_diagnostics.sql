-- uses: launcher_status, current_reports
SELECT run_id, final_status, diagnostics
FROM launcher_status JOIN current_reports USING (app_id)
WHERE terminal_state IS NOT NULL AND final_status <> 'SUCCEEDED'
