-- uses: launcher_status
SELECT run_id, app_id FROM launcher_status
