SELECT DISTINCT run_id, line_no, redacted AS line, redacted IS DISTINCT FROM original AS changed
FROM (
  SELECT l.run_id, line_no, line AS original,
         regexp_replace(
           replace(replace(line, coalesce(a.prop_value, ''), '***'), coalesce(b.prop_value, ''), '***'),
           '(-p, |password=)[^,;\] ]+', '\1***', 'g'
         ) AS redacted
  FROM job_logs l
  LEFT JOIN run_props a ON a.run_id = l.run_id AND a.prop_key = 'passowrd'
  LEFT JOIN run_props b ON b.run_id = l.run_id AND b.prop_key = 'password'
)
