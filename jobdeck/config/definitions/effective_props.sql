-- uses: run_settings
SELECT run_id, prop_key,
       coalesce(nullif(props[prop_key], ''), nullif(system_value, ''), default_value) AS prop_value,
       CASE WHEN props[prop_key] <> '' THEN 'job' WHEN system_value <> '' THEN 'system' ELSE 'default' END AS origin
FROM run_settings JOIN prop_fallbacks USING (job_type)
