-- uses: log_lines
SELECT run_id, min(line_no) AS line_no, max(logged_at) AS logged_at, max(level) AS level,
       string_agg(message, chr(10) ORDER BY line_no) AS message, count(*) AS line_count
FROM (
  SELECT *, count(level) OVER (PARTITION BY run_id ORDER BY line_no) AS entry FROM (SELECT DISTINCT * FROM log_lines)
)
GROUP BY run_id, entry
