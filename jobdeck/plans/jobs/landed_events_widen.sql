-- ADD COLUMNS has no IF NOT EXISTS, and this job runs again for every delivery.
DECLARE widening STRING;

SET VARIABLE widening = (
  SELECT CASE WHEN contains(typeof(first(struct(*))), ',value:') THEN 'REFRESH TABLE landed_events'
              ELSE 'ALTER TABLE landed_events ADD COLUMNS (value DOUBLE)' END
  FROM landed_events
  WHERE false
);

EXECUTE IMMEDIATE widening;

ALTER TABLE landed_events RECOVER PARTITIONS;
