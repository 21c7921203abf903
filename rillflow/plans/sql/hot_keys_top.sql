-- The ten heaviest keys of each source, ranked by count then key.
WITH f AS (
  SELECT json_extract_string(CASE WHEN json_valid(k) THEN k END, '$.payload.visit_id') AS key_value
  FROM (SELECT DISTINCT ON (topic, topic_partition, record_offset) TRY(decode(record_key)) AS k FROM visit_changes)
), counts AS (
  SELECT 'visit_changes.visit_id' AS source, key_value, count(*) AS n_rows FROM f GROUP BY ALL
  UNION ALL
  SELECT 'page_views.event_key', event_key, count(*) FROM page_views GROUP BY ALL
  UNION ALL
  SELECT 'gateway_requests.event_key', event_key, count(*)
  FROM (SELECT DISTINCT ON (request_id) * FROM gateway_requests) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY n_rows DESC, key_value ASC NULLS FIRST) AS rank
  FROM counts
)
SELECT source, key_value, n_rows, rank FROM ranked WHERE rank <= 10
