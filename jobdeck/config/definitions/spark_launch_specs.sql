-- uses: run_settings
WITH launches AS (
  SELECT run_id, props, nullif(props['spark.main.class'], '') AS main_class,
         list_transform(
           [nullif(props['spark.jar'], ''), nullif(props['spark.properties.file'], '')]
             || regexp_extract_all(coalesce(props['spark.files'], ''), '[^,]+'),
           lambda path: if(path[1] <> '/' AND props['working.dir'] <> '', props['working.dir'] || '/' || path, path)
         ) AS paths
  FROM run_settings
  WHERE job_type = 'spark'
), flagged AS (
  SELECT run_id,
         string_agg(concat_ws(' ', '--' || prop_key[11:], nullif(prop_value, '')), ' ' ORDER BY prop_key) AS flags
  FROM (SELECT DISTINCT * FROM run_props WHERE starts_with(prop_key, 'sparkconf.'))
  GROUP BY run_id
)
SELECT run_id, paths[1] IS NOT NULL AND paths[2] IS NOT NULL AND main_class IS NOT NULL AS launchable,
       paths[1] AS jar, paths[2] AS properties_file, main_class,
       coalesce(props['spark.master'], 'yarn') AS master,
       coalesce(props['spark.mode'], 'cluster') AS deploy_mode,
       coalesce(props['spark.app.name'], main_class) AS app_name,
       coalesce(array_to_string(paths[3:], ','), '') AS files,
       coalesce(flags, '') AS flags,
       coalesce(array_to_string(regexp_extract_all(props['spark.app.arguments'], '[^[:space:]]+'), ' '), '')
         AS arguments
FROM launches LEFT JOIN flagged USING (run_id)
