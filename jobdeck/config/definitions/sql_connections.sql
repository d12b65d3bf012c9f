-- uses: run_settings
SELECT r.*,
       coalesce(nullif(props['db.url'], ''), fallback['db.url']) AS db_url,
       coalesce(nullif(props['user.name'], ''), fallback['user.name']) AS user_name,
       coalesce(nullif(props['driver.class'], ''), fallback['driver.class']) AS driver_class
FROM run_settings r LEFT JOIN (
  SELECT job_type, map(list(prop_key), list(coalesce(nullif(system_value, ''), default_value))) AS fallback
  FROM prop_fallbacks
  GROUP BY job_type
) USING (job_type)
WHERE job_type = 'sql'
