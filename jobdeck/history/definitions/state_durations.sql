-- uses: launcher_status
SELECT cluster_id, state, next_state, count(*) AS transition_count, count(DISTINCT run_id) AS run_count,
       sum(greatest(stay, 0)) / 1e6 AS total_seconds, max(greatest(stay, 0)) / 1e6 AS max_seconds
FROM (
  SELECT run_id, state, lead(state) OVER run AS next_state, epoch_us(lead(ts) OVER run) - epoch_us(ts) AS stay
  FROM (SELECT DISTINCT * FROM launcher_events) JOIN launcher_status USING (run_id)
  WHERE kind = 'state' AND (terminal_seq IS NULL OR seq <= terminal_seq)
  WINDOW run AS (PARTITION BY run_id ORDER BY seq)
) LEFT JOIN runs USING (run_id)
WHERE next_state IS NOT NULL
GROUP BY ALL
