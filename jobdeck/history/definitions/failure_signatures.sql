-- uses: current_reports
SELECT trim(regexp_replace(regexp_replace(first_line, '[0-9]+', '#', 'g'), '[[:space:]]+', ' ', 'g'), ' ') AS signature,
       count(*) AS app_count, count(*) / sum(count(*)) OVER () AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, min(app_id) AS example_app_id
FROM (
  SELECT *, regexp_extract(coalesce(diagnostics, ''), '[^\n]*[^[:space:]][^\n]*') AS first_line
  FROM current_reports
  WHERE final_status IN ('FAILED', 'KILLED')
)
GROUP BY signature
