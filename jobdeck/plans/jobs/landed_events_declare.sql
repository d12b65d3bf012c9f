-- A table with a location of its own is external: no statement here touches the files.
CREATE TABLE IF NOT EXISTS landed_events (
  event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, props STRING, event_day DATE
) USING parquet PARTITIONED BY (event_day) LOCATION '${landing_dir}';

ALTER TABLE landed_events RECOVER PARTITIONS;
