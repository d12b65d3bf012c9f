SELECT run_id,
       arg_min(app_id, seq) FILTER (kind = 'info' AND app_id <> '') AS app_id,
       arg_min(state, seq) FILTER (ends_run) AS terminal_state,
       arg_min(ts, seq) FILTER (ends_run) AS terminal_at,
       min(seq) FILTER (ends_run) AS terminal_seq
FROM (SELECT *, kind = 'state' AND state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST') AS ends_run FROM launcher_events)
GROUP BY run_id
