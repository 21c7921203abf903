-- Every distinct record labelled by kind, with its key and both row images.
WITH rec AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) *, TRY(decode(record_value)) AS v, TRY(decode(record_key)) AS k
  FROM visit_changes
), j AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v, '$.payload') = 'OBJECT' THEN v END AS jv,
         CASE WHEN json_valid(k) THEN k END AS jk
  FROM rec
), dec AS (
  SELECT topic, topic_partition, record_offset, record_key, record_value, produced_at,
    json_extract_string(jk, '$.payload.visit_id') AS visit_id,
    make_timestamp(TRY_CAST(json_extract(jk, '$.payload.visit_time') AS BIGINT)) AS visit_time,
    CASE WHEN record_value IS NULL THEN 'tombstone'
         WHEN jv IS NULL THEN 'malformed'
         WHEN json_extract_string(jv, '$.payload.op') = 'c' THEN 'insert'
         WHEN json_extract_string(jv, '$.payload.op') = 'u' THEN 'update'
         WHEN json_extract_string(jv, '$.payload.op') = 'd' THEN 'delete'
         ELSE 'other' END AS kind,
    json_extract_string(jv, '$.payload.op') AS op,
    CASE WHEN json_type(jv, '$.payload.before') = 'OBJECT' THEN struct_pack(
      visit_id := json_extract_string(jv, '$.payload.before.visit_id'),
      user_id := TRY_CAST(json_extract(jv, '$.payload.before.user_id') AS INTEGER),
      visited_page := json_extract_string(jv, '$.payload.before.visited_page'),
      visit_time := make_timestamp(TRY_CAST(json_extract(jv, '$.payload.before.visit_time') AS BIGINT)),
      device_type := json_extract_string(jv, '$.payload.before.device_type'),
      device_os := json_extract_string(jv, '$.payload.before.device_os')) END AS before,
    CASE WHEN json_type(jv, '$.payload.after') = 'OBJECT' THEN struct_pack(
      visit_id := json_extract_string(jv, '$.payload.after.visit_id'),
      user_id := TRY_CAST(json_extract(jv, '$.payload.after.user_id') AS INTEGER),
      visited_page := json_extract_string(jv, '$.payload.after.visited_page'),
      visit_time := make_timestamp(TRY_CAST(json_extract(jv, '$.payload.after.visit_time') AS BIGINT)),
      device_type := json_extract_string(jv, '$.payload.after.device_type'),
      device_os := json_extract_string(jv, '$.payload.after.device_os')) END AS after,
    CASE WHEN json_type(jv, '$.payload.source.lsn') IN ('UBIGINT', 'BIGINT')
         THEN json_extract(jv, '$.payload.source.lsn')::BIGINT END AS lsn,
    CASE WHEN json_type(jv, '$.payload.source.ts_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN json_extract(jv, '$.payload.source.ts_ms')::DOUBLE END AS commit_ms
  FROM j
)
SELECT topic, topic_partition, record_offset, visit_id, visit_time, kind,
       CASE WHEN kind IN ('tombstone', 'malformed') THEN NULL ELSE op END AS op, before, after
FROM dec
