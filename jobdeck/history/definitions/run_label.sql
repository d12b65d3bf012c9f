SELECT run_id,
       printf('azk_%s_%s_%d.%d', coalesce(project, 'null'), coalesce(flow_id, 'null'), exec_id, attempt) AS label
FROM runs
