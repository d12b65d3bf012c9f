-- uses: run_outcome, parsed_fetches
SELECT cluster_id, count(*) AS run_count,
       count(*) FILTER (readiness = 'at once') AS settled_at_once,
       count(*) FILTER (readiness = 'later') AS settled_later,
       count(*) FILTER (readiness IS NULL) AS unsettled,
       count(*) FILTER (success AND terminal_state <> 'FINISHED' AND first_status IS DISTINCT FROM 'SUCCEEDED')
         AS missed_rescues
FROM (
  SELECT *, CASE WHEN first_status IN ('SUCCEEDED', 'FAILED', 'KILLED') THEN 'at once'
                 WHEN final_status IN ('SUCCEEDED', 'FAILED', 'KILLED') THEN 'later' END AS readiness
  FROM run_outcome
  LEFT JOIN runs USING (run_id)
  LEFT JOIN (
    SELECT app_id, first(final_status ORDER BY fetch_no) AS first_status FROM parsed_fetches GROUP BY app_id
  ) USING (app_id)
  WHERE terminal_state IS NOT NULL AND app_id IS NOT NULL
)
GROUP BY cluster_id
