-- uses: run_outcome
SELECT run_id, terminal_state, app_id, final_status, success FROM run_outcome WHERE terminal_state IS NOT NULL
