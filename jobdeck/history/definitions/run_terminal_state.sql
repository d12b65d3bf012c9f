-- uses: launcher_status
SELECT run_id, terminal_state FROM launcher_status
