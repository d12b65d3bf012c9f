-- uses: launcher_status
SELECT run_id, app_id, terminal_state FROM launcher_status
