SELECT DISTINCT app_id, fetch_no, fetched_at,
       json_extract_string(report, '$.appState') AS app_state,
       json_extract_string(report, '$.finalAppStatus') AS final_status,
       json_extract_string(report, '$.diagnosticsInfo') AS diagnostics,
       report IS NULL AS is_malformed
FROM (
  SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS report FROM app_reports_raw
)
