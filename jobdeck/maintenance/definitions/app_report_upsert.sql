-- uses: parsed_fetches, current_reports
SELECT counts.*, fetch_no, app_state, final_status, diagnostics
FROM (
  SELECT app_id, count(*) AS fetch_count, count(*) FILTER (is_malformed) AS malformed_count
  FROM parsed_fetches
  GROUP BY app_id
) counts
LEFT JOIN current_reports USING (app_id)
