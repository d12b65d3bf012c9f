-- Every run with its properties as a map, null if it has none.
SELECT runs.*, props
FROM runs LEFT JOIN (
  SELECT run_id, map_from_entries(list(DISTINCT {'key': prop_key, 'value': prop_value})) AS props
  FROM run_props
  GROUP BY run_id
) USING (run_id)
