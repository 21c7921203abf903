-- Inserts per device type and OS with re-sends (same record key and lsn) counted once.
WITH rec AS (
  SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, record_key,
         TRY(decode(record_value)) AS v
  FROM visit_changes WHERE topic = 'cdc1.site_tracking.page_visits'
), j AS (
  SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM rec
), ins AS (
  SELECT record_key,
    CASE WHEN json_type(jv, '$.payload.source.lsn') IN ('UBIGINT', 'BIGINT')
         THEN json_extract(jv, '$.payload.source.lsn')::BIGINT END AS lsn,
    CASE WHEN json_type(jv, '$.payload.after.device_type') = 'VARCHAR'
         THEN json_extract_string(jv, '$.payload.after.device_type') END AS device_type,
    CASE WHEN json_type(jv, '$.payload.after.device_os') = 'VARCHAR'
         THEN json_extract_string(jv, '$.payload.after.device_os') END AS device_os
  FROM j
  WHERE json_type(jv, '$.payload.op') = 'VARCHAR' AND json_extract_string(jv, '$.payload.op') = 'c'
), u AS (
  SELECT device_type, device_os FROM (SELECT DISTINCT ON (record_key, lsn) * FROM ins WHERE lsn IS NOT NULL)
  UNION ALL
  SELECT device_type, device_os FROM ins WHERE lsn IS NULL
)
SELECT device_type, device_os, count(*) AS n_inserts FROM u GROUP BY ALL
