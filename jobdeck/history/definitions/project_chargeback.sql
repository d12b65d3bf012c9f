-- uses: run_label
WITH matched AS (
  SELECT a.*,
         (SELECT min(run_id) FROM launcher_events e JOIN runs USING (run_id) WHERE e.app_id = a.app_id) AS by_id,
         (SELECT min(run_id) FROM runs r JOIN run_label USING (run_id)
          WHERE job_type = 'sql' AND label = a.app_name AND r.cluster_id = a.cluster_id) AS by_label
  FROM (SELECT DISTINCT * FROM cluster_apps) a
), charged AS (
  SELECT CAST(date_trunc('week', submitted_at) AS DATE) AS week_start, m.cluster_id,
         CASE WHEN by_id IS NOT NULL THEN 'app_id' WHEN by_label IS NOT NULL THEN 'label' ELSE 'none' END AS matched_by,
         project, count(*) AS app_count,
         CAST(coalesce(sum(vcore_seconds), 0) AS BIGINT) AS vcore_seconds,
         CAST(coalesce(sum(mb_seconds), 0) AS BIGINT) AS mb_seconds,
         CAST(coalesce(sum(vcore_seconds) FILTER (attempt > 0), 0) AS BIGINT) AS retry_vcore_seconds
  FROM matched m LEFT JOIN runs ON run_id = coalesce(by_id, by_label)
  GROUP BY ALL
)
SELECT *, vcore_seconds / nullif(sum(vcore_seconds) OVER (PARTITION BY week_start, cluster_id), 0) AS vcore_share
FROM charged
