WITH spans AS (
  SELECT DISTINCT app_id, cluster_id, started_at, coalesce(finished_at, max(submitted_at) OVER ()) AS finished_at
  FROM cluster_apps
), hourly AS (
  SELECT app_id, cluster_id, hour_start,
         greatest(started_at, hour_start) AS since, least(finished_at, hour_start + INTERVAL 1 HOUR) AS until
  FROM (
    SELECT *, unnest(range(date_trunc('hour', started_at), finished_at, INTERVAL 1 HOUR)) AS hour_start
    FROM spans
    WHERE started_at < finished_at
  )
), crowded AS (
  SELECT a.*, count(*) AS running
  FROM hourly a JOIN hourly b USING (cluster_id, hour_start)
  WHERE b.since <= a.since AND a.since < b.until
  GROUP BY ALL
)
SELECT cluster_id, hour_start, count(*) AS app_count, max(running) AS peak_apps,
       sum(epoch_us(until) - epoch_us(since)) / 1e6 AS busy_seconds
FROM crowded
GROUP BY ALL
