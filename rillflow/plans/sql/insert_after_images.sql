-- After images of insert records of the visits topic, flattened; a null image gives nulls.
WITH rec AS (
  SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset,
         TRY(decode(record_value)) AS v
  FROM visit_changes WHERE topic = 'cdc1.site_tracking.page_visits'
), j AS (
  SELECT topic_partition, record_offset, CASE WHEN json_valid(v) THEN v END AS jv FROM rec
)
SELECT topic_partition, record_offset,
  json_extract_string(jv, '$.payload.after.visit_id') AS visit_id,
  TRY_CAST(json_extract(jv, '$.payload.after.user_id') AS INTEGER) AS user_id,
  json_extract_string(jv, '$.payload.after.visited_page') AS visited_page,
  make_timestamp(TRY_CAST(json_extract(jv, '$.payload.after.visit_time') AS BIGINT)) AS visit_time,
  json_extract_string(jv, '$.payload.after.device_type') AS device_type,
  json_extract_string(jv, '$.payload.after.device_os') AS device_os
FROM j
WHERE json_type(jv, '$.payload.op') = 'VARCHAR' AND json_extract_string(jv, '$.payload.op') = 'c'
