-- uses: run_outcome
SELECT run_id, last_state, last_ts, (epoch_us(present) - epoch_us(last_ts)) / 1e6 AS silent_seconds,
       app_id, final_status
FROM run_outcome JOIN (
  SELECT run_id, arg_max(state, seq) AS last_state, arg_max(ts, seq) AS last_ts, max(max(ts)) OVER () AS present
  FROM launcher_events
  GROUP BY run_id
) USING (run_id)
WHERE terminal_state IS NULL AND last_ts < present - INTERVAL 6 HOURS
