-- Records of the included schema renamed to replica.<schema>.<table>; schema and table come from
-- payload.source, or from the topic name when the value has no source.
WITH rec AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) *, TRY(decode(record_value)) AS v
  FROM visit_changes
), j AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v, '$.payload') = 'OBJECT' THEN v END AS jv FROM rec
), s AS (
  SELECT *,
    coalesce(json_extract_string(jv, '$.payload.source.schema'), split_part(topic, '.', 2)) AS sch,
    coalesce(json_extract_string(jv, '$.payload.source.table'), split_part(topic, '.', 3)) AS tbl
  FROM j
)
SELECT 'replica.' || sch || '.' || tbl AS topic, topic AS source_topic, topic_partition, record_offset,
       TRY(decode(record_key)) AS record_key, v AS record_value
FROM s WHERE sch IN ('site_tracking')
