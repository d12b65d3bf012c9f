SELECT DISTINCT run_id, seq, CAST(ts AS DATE) AS event_day, ts, kind, state, app_id, received_at FROM launcher_events
