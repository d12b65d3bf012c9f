-- uses: run_outcome
SELECT cluster_id, terminal_state, final_status, count(*) AS run_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share,
       conflict
FROM run_outcome LEFT JOIN runs USING (run_id)
GROUP BY cluster_id, terminal_state, final_status, conflict
