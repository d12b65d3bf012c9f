-- uses: sql_connections, log_password_redaction
SELECT lower(nullif(regexp_extract(db_url, '^jdbc:[[:alnum:]]+://([[:alnum:].-]+)(:\d{1,5})?($|[/;?])', 1), ''))
         AS host,
       user_name, count(DISTINCT run_id) AS run_count, count(*) AS line_count, count(DISTINCT project) AS project_count,
       min(started_at) AS first_exposed, max(started_at) AS last_exposed
FROM sql_connections JOIN log_password_redaction USING (run_id)
WHERE changed
GROUP BY ALL
