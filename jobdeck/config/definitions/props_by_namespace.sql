SELECT run_id, namespace, count(*) AS setting_count,
       string_agg(prop_key[length(namespace) + 2:] || '=' || prop_value, chr(10) ORDER BY prop_key) AS settings
FROM (
  SELECT DISTINCT *, regexp_extract(prop_key, '^(hiveconf|hivevar|params|sparkconf)\.', 1) AS namespace FROM run_props
)
WHERE namespace <> ''
GROUP BY ALL
