-- uses: sql_connections, memory_limit_audit, invalid_sql_runs, run_label
SELECT run_id, coalesce(nullif(verdict, 'ok'), reason, 'admitted') AS decision,
       CASE WHEN decision = 'admitted' THEN if(props['query'] <> '', 'query', 'script') END AS source_kind,
       props[source_kind] AS source_text,
       CASE WHEN decision = 'admitted' THEN db_url END AS db_url,
       CASE WHEN decision = 'admitted' THEN user_name END AS user_name,
       CASE WHEN decision = 'admitted' THEN driver_class END AS driver_class,
       CASE WHEN decision = 'admitted' THEN label END AS label
FROM sql_connections
JOIN memory_limit_audit USING (run_id)
JOIN run_label USING (run_id)
LEFT JOIN invalid_sql_runs USING (run_id)
