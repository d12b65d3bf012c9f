-- Spark stops reading after the first JSON value. So props is parsed as the first of two elements of an array, whose
-- second holds a hash of it: only one whole value leaves that seal in second and last place.
WITH parsed AS (
  SELECT ts, value, event_type, string(xxhash64(props)) AS seal,
         from_json(concat('[', props, ',{"k":"', seal, '"}]'), 'ARRAY<STRUCT<k: STRING>>',
                   map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')) AS sealed
  FROM events
), texts AS (
  SELECT ts, value,
         CASE WHEN event_type = 'error' THEN event_type
              WHEN size(sealed) = 2 AND sealed[1].k = seal THEN sealed[0].k END AS text
  FROM parsed
), readings AS (
  -- The cast alone would also take 60d, 0x1p6 and inf for numbers.
  SELECT CAST(convert_timezone('UTC', current_timezone(), ts) AS DATE) AS local_day,
         value,
         CASE WHEN text RLIKE '\\A\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*\\z'
              THEN CAST(text AS DOUBLE) END AS reading
  FROM texts
)
SELECT local_day,
       count(*) AS event_count,
       count_if(reading IS NULL) AS unreadable_count,
       count_if(reading >= ${hiveconf:min.reading}) AS high_count,
       sum(value / reading) AS ratio_sum
FROM readings
GROUP BY local_day;
