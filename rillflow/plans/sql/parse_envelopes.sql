-- op and the after image's device type and OS of every record of the visits topic;
-- a field is null unless the value is JSON and the field is a JSON string.
WITH rec AS (
  SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset,
         TRY(decode(record_value)) AS v
  FROM visit_changes WHERE topic = 'cdc1.site_tracking.page_visits'
), j AS (
  SELECT topic_partition, record_offset, CASE WHEN json_valid(v) THEN v END AS jv FROM rec
)
SELECT topic_partition, record_offset,
  CASE WHEN json_type(jv, '$.payload.op') = 'VARCHAR' THEN json_extract_string(jv, '$.payload.op') END AS op,
  CASE WHEN json_type(jv, '$.payload.after.device_type') = 'VARCHAR'
       THEN json_extract_string(jv, '$.payload.after.device_type') END AS device_type,
  CASE WHEN json_type(jv, '$.payload.after.device_os') = 'VARCHAR'
       THEN json_extract_string(jv, '$.payload.after.device_os') END AS device_os
FROM j
