-- uses: launcher_status, current_reports
SELECT run_id, app_id, terminal_state, final_status,
       CASE WHEN terminal_state IS NULL THEN NULL
            WHEN terminal_state = 'FINISHED' OR final_status = 'SUCCEEDED' THEN true
            ELSE false END AS success,
       CASE WHEN terminal_state IS NULL THEN NULL
            WHEN final_status IS NULL THEN terminal_state = 'FINISHED'
            ELSE final_status = 'SUCCEEDED' END AS strict_success,
       coalesce((terminal_state = 'FINISHED') <> (final_status = 'SUCCEEDED'), false) AS conflict
FROM launcher_status LEFT JOIN current_reports USING (app_id)
