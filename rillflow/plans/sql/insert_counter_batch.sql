-- Insert records (op exactly "c") of the visits topic per after-image device type and OS.
WITH rec AS (
  SELECT DISTINCT ON (topic_partition, record_offset) TRY(decode(record_value)) AS v
  FROM visit_changes WHERE topic = 'cdc1.site_tracking.page_visits'
), j AS (
  SELECT CASE WHEN json_valid(v) THEN v END AS jv FROM rec
)
SELECT
  CASE WHEN json_type(jv, '$.payload.after.device_type') = 'VARCHAR'
       THEN json_extract_string(jv, '$.payload.after.device_type') END AS device_type,
  CASE WHEN json_type(jv, '$.payload.after.device_os') = 'VARCHAR'
       THEN json_extract_string(jv, '$.payload.after.device_os') END AS device_os,
  count(*) AS n_inserts
FROM j
WHERE json_type(jv, '$.payload.op') = 'VARCHAR' AND json_extract_string(jv, '$.payload.op') = 'c'
GROUP BY ALL
