-- The earlier export with the visits feed applied: the newest record per key decides.
WITH rec AS (
  SELECT *, TRY(decode(record_value)) AS v, TRY(decode(record_key)) AS k
  FROM visit_changes WHERE topic = 'cdc1.site_tracking.page_visits'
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
),
usable AS (
  SELECT * FROM dec
  WHERE visit_id IS NOT NULL AND visit_time IS NOT NULL
    AND (kind = 'tombstone' OR op = 'd' OR (op IN ('c', 'u', 'r') AND after IS NOT NULL))
), deciding AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id, visit_time
                                               ORDER BY topic_partition DESC, record_offset DESC) AS rn
                 FROM usable) WHERE rn = 1
), moves AS (
  SELECT before.visit_id AS visit_id, before.visit_time AS visit_time, max(lsn) AS move_lsn
  FROM usable
  WHERE op = 'u' AND before.visit_id IS NOT NULL AND before.visit_time IS NOT NULL
    AND NOT (before.visit_id = visit_id AND before.visit_time = visit_time)
  GROUP BY ALL
), state AS (
  SELECT coalesce(d.visit_id, m.visit_id) AS visit_id, coalesce(d.visit_time, m.visit_time) AS visit_time,
         d.op, d.lsn, d.after, m.move_lsn, m.visit_id IS NOT NULL AS moved
  FROM deciding d FULL OUTER JOIN moves m ON d.visit_id = m.visit_id AND d.visit_time = m.visit_time
), live AS (
  SELECT *, coalesce(op IN ('c', 'u', 'r'), false)
            AND NOT (moved AND NOT coalesce(lsn > move_lsn, false)) AS is_live
  FROM state
), base AS (SELECT DISTINCT * FROM visit_dump_old),
rebuilt AS (
  SELECT b.visit_id, b.user_id, b.visited_page, b.visit_time, b.device_type, b.device_os FROM base b
  WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.visit_id = b.visit_id AND l.visit_time = b.visit_time)
  UNION ALL
  SELECT after.visit_id, after.user_id, after.visited_page, after.visit_time, after.device_type, after.device_os
  FROM live WHERE is_live
)
SELECT * FROM rebuilt
