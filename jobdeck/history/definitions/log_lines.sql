-- Every non-null line, repeats included. Time and level are null unless it is a head line.
SELECT run_id, line_no, line, logged_at,
       CASE WHEN logged_at IS NOT NULL THEN split_part(line, ' ', 3) END AS level,
       CASE WHEN logged_at IS NOT NULL THEN regexp_replace(line, '^(\S+ ){3}', '') ELSE line END AS message
FROM (
  SELECT *, CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3} (INFO|WARN|ERROR) ')
                 THEN try_strptime(line[:23], '%Y-%m-%d %H:%M:%S.%g') END AS logged_at
  FROM job_logs
  WHERE line IS NOT NULL
)
