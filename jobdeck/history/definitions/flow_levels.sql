-- uses: flow_walks
WITH known AS (SELECT DISTINCT project, flow_id, job_id FROM flow_edges)
SELECT project, flow_id, job_id, status, CASE WHEN status = 'ok' THEN longest END AS level, upstream_count
FROM (
  SELECT j.project, j.flow_id, j.job_id,
         CASE WHEN bool_or(hops > jobs) THEN 'cycle'
              WHEN count(depends_on) > count(d.job_id) THEN 'missing'
              ELSE 'ok' END AS status,
         coalesce(max(hops), 0) AS longest,
         count(DISTINCT depends_on) FILTER (depends_on <> j.job_id) AS upstream_count
  FROM known j
  LEFT JOIN flow_walks w ON w.project = j.project AND w.flow_id = j.flow_id AND w.job_id = j.job_id
  LEFT JOIN known d ON d.project = j.project AND d.flow_id = j.flow_id AND d.job_id = w.depends_on
  GROUP BY j.project, j.flow_id, j.job_id
)
