-- uses: launcher_status
SELECT logged.*, app_id AS event_app_id,
       CASE WHEN app_id IS NULL THEN 'recovered' WHEN app_id = log_app_id THEN 'same' ELSE 'different' END AS agreement
FROM (
  SELECT run_id, count(DISTINCT line_no) AS report_lines,
         arg_min(report.id, line_no) AS log_app_id, arg_max(report.state, line_no) AS last_state
  FROM (
    SELECT *, regexp_extract(
      line, 'INFO Client: Application report for (application_\d+_\d+) \(state: (\w+)\)', ['id', 'state']
    ) AS report
    FROM job_logs
  )
  WHERE report.id <> ''
  GROUP BY run_id
) logged
LEFT JOIN launcher_status USING (run_id)
