-- uses: decided_runs
SELECT chain[1].project AS project, chain[1].flow_id AS flow_id, job_id, count(*) AS chain_count,
       count(*) FILTER (chain[1].failed) AS first_failed,
       count(*) FILTER (chain[1].failed AND len(chain) > 1) AS retried,
       count(*) FILTER (chain[1].failed AND len(chain) > 1 AND NOT chain[-1].failed) AS recovered,
       coalesce(sum(list_sum(spent[2:])), 0) / 1e6 AS retry_seconds
FROM (
  SELECT job_id,
         list(r ORDER BY attempt, started_at, run_id) AS chain,
         list(greatest(epoch_us(ended_at) - epoch_us(started_at), 0) ORDER BY attempt, started_at, run_id) AS spent
  FROM decided_runs r
  GROUP BY exec_id, job_id
)
GROUP BY ALL
