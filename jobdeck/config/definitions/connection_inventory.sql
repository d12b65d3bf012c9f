-- uses: sql_connections
SELECT lower(nullif(url.host, '')) AS host, CAST(nullif(url.port, '') AS INT) AS port, nullif(url.db, '') AS db_name,
       user_name, count(*) AS run_count, count(*) FILTER (exit_code <> 0) AS failed_count,
       count(DISTINCT project) AS project_count, max(started_at) AS last_used
FROM (
  SELECT *, regexp_extract(
    db_url, '^jdbc:[[:alnum:]]+://([[:alnum:].-]+)(?::(\d{1,5}))?(?:$|[;?]|/([^;?]*))', ['host', 'port', 'db']
  ) AS url
  FROM sql_connections
)
GROUP BY ALL
