-- uses: log_lines
SELECT run_id, line_no, message,
       count(*) FILTER (level = 'ERROR') OVER (PARTITION BY run_id) AS error_count,
       count(*) FILTER (level = 'WARN') OVER run AS warnings_before,
       coalesce(string_agg(line, chr(10)) OVER (run ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), '') AS context
FROM (SELECT DISTINCT * FROM log_lines)
WINDOW run AS (PARTITION BY run_id ORDER BY line_no)
QUALIFY level = 'ERROR' AND count(*) FILTER (level = 'ERROR') OVER run = 1
