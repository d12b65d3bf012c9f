-- uses: run_settings
WITH sized AS (
  SELECT run_id, list_transform(
    [coalesce(props['Xms'], '64M'), coalesce(props['Xmx'], '256M'), max_xms, max_xmx],
    lambda size: TRY_CAST(
      CAST(TRY_CAST(regexp_extract(size, '^([0-9]+)[KMGkmg]?$', 1) AS BIGINT) AS HUGEINT)
        * (1 << 10 * instr('KMG', upper(size[-1])))
      AS BIGINT
    )
  ) AS bytes
  FROM run_settings LEFT JOIN memory_limits USING (cluster_id)
  WHERE job_type = 'sql'
)
SELECT run_id, bytes[1] AS xms_bytes, bytes[2] AS xmx_bytes,
       CASE WHEN bytes[1] IS NULL OR bytes[2] IS NULL THEN 'unparseable'
            WHEN bytes[1] > bytes[3] THEN 'xms_exceeded'
            WHEN bytes[2] > bytes[4] THEN 'xmx_exceeded'
            ELSE 'ok' END AS verdict
FROM sized
