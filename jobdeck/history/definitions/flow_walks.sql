-- Every length of walk along dependencies, up to one more than the flow has jobs, which only a cycle allows.
WITH RECURSIVE walks AS (
  SELECT project, flow_id, job_id, depends_on, 1 AS hops, jobs
  FROM flow_edges
  JOIN (SELECT project, flow_id, count(DISTINCT job_id) AS jobs FROM flow_edges GROUP BY ALL) USING (project, flow_id)
  WHERE depends_on IS NOT NULL
  UNION
  SELECT w.project, w.flow_id, w.job_id, e.depends_on, hops + 1, jobs
  FROM walks w JOIN flow_edges e ON e.project = w.project AND e.flow_id = w.flow_id AND e.job_id = w.depends_on
  WHERE e.depends_on IS NOT NULL AND hops <= jobs
)
SELECT * FROM walks
