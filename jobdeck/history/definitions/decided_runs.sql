-- uses: run_outcome
SELECT runs.*, CASE WHEN job_type = 'spark' THEN NOT success ELSE exit_code <> 0 END AS failed
FROM runs LEFT JOIN run_outcome USING (run_id)
