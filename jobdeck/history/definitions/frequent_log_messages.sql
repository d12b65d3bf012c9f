-- uses: log_lines
SELECT level, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS line_count
FROM log_lines
WHERE level IS NOT NULL
GROUP BY level, pattern
QUALIFY count(*) >= 0.005 * sum(count(*)) OVER ()
