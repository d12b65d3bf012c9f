-- uses: launcher_status, current_reports
SELECT run_id, s.app_id,
       EXISTS (SELECT 1 FROM app_reports_raw a WHERE a.app_id = s.app_id) AS has_report,
       app_state, final_status, diagnostics
FROM launcher_status s LEFT JOIN current_reports USING (app_id)
