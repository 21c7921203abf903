-- Distinct records per topic, UTC hour of arrival and kind.
WITH rec AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) *, TRY(decode(record_value)) AS v
  FROM visit_changes
), k AS (
  SELECT topic, produced_at,
    CASE WHEN record_value IS NULL THEN 'tombstone'
         WHEN NOT coalesce(json_valid(v), false) THEN 'malformed'
         WHEN json_type(v, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN json_extract_string(v, '$.payload.op') = 'c' THEN 'insert'
         WHEN json_extract_string(v, '$.payload.op') = 'u' THEN 'update'
         WHEN json_extract_string(v, '$.payload.op') = 'd' THEN 'delete'
         ELSE 'other' END AS kind
  FROM rec
)
SELECT topic, date_trunc('hour', produced_at AT TIME ZONE 'UTC') AS hour, kind, count(*) AS n_records
FROM k GROUP BY ALL
