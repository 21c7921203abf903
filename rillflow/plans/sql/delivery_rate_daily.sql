-- Requests per topic and UTC day by route.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM gateway_requests),
p AS (
  SELECT *, coalesce(json_valid(body), false) AS is_json,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_arr,
         endpoint = 'ingest_fallback' AS fallback,
         endpoint = 'ingest_fallback' AND coalesce(broker_reachable = false, false) AS unreachable
  FROM req
), el AS (
  SELECT p.request_id, i.i AS pos, json_extract(p.body, '$[' || i.i || ']') AS e
  FROM p, range(CASE WHEN p.is_arr THEN json_array_length(p.body)::BIGINT ELSE 0 END) AS i(i)
), el2 AS (
  SELECT request_id, pos, e, json_type(e) AS t, json_type(e, '$.payload') AS pt FROM el
), norm AS (
  SELECT request_id, pos,
    t = 'OBJECT' AND pt IS NOT NULL AND pt = 'NULL' AS null_payload,
    CASE WHEN t = 'VARCHAR' THEN json_extract_string(e, '$')
         WHEN t = 'OBJECT' AND pt IS NOT NULL THEN
           CASE WHEN pt = 'VARCHAR' THEN json_extract_string(e, '$.payload')
                WHEN pt = 'NULL' THEN NULL
                ELSE json_extract(e, '$.payload')::VARCHAR END
         ELSE e::VARCHAR END AS payload
  FROM el2
), ids AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload, '$.id') IS NOT NULL
                      AND json_type(payload, '$.id') <> 'NULL'
                 THEN CASE WHEN json_type(payload, '$.id') = 'VARCHAR' THEN json_extract_string(payload, '$.id')
                           ELSE json_extract(payload, '$.id')::VARCHAR END END AS id
  FROM norm
), flags AS (
  SELECT request_id, bool_or(null_payload) AS any_null_payload, bool_or(id IS NULL) AS any_missing_id
  FROM ids GROUP BY request_id
), reasons AS (
  SELECT p.*, CASE WHEN NOT p.is_json THEN 'bad_json'
                   WHEN NOT p.is_arr THEN 'not_array'
                   WHEN coalesce(f.any_null_payload, false) THEN 'null_payload'
                   WHEN coalesce(f.any_missing_id, false) AND NOT p.unreachable THEN 'missing_id' END AS reason
  FROM p LEFT JOIN flags f USING (request_id)
), ledger AS (
  SELECT DISTINCT r.request_id, i.id, r.received_at
  FROM reasons r JOIN ids i USING (request_id)
  WHERE r.reason IS NULL AND i.id IS NOT NULL
), failed AS (
  SELECT request_id, count(*) AS failed_count FROM ledger l
  WHERE NOT EXISTS (SELECT 1 FROM delivery_acks a WHERE a.request_id = l.request_id AND a.id = l.id
                    AND a.acked_at <= l.received_at + INTERVAL 20 SECOND)
  GROUP BY request_id
), routed AS (
  SELECT r.*, coalesce(f.failed_count, 0) AS failed_count,
         CASE WHEN r.is_arr THEN json_array_length(r.body) ELSE 0 END AS total_count,
         CASE WHEN r.reason IS NOT NULL THEN 'rejected'
              WHEN r.unreachable THEN 'spool_unreachable'
              WHEN r.fallback AND coalesce(f.failed_count, 0) > 0
                   AND coalesce(f.failed_count, 0) = json_array_length(r.body) THEN 'spool_all_failed'
              WHEN coalesce(f.failed_count, 0) > 0 THEN 'retry'
              ELSE 'delivered' END AS route
  FROM reasons r LEFT JOIN failed f USING (request_id)
)
SELECT topic, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE route = 'delivered') AS n_delivered,
       count(*) FILTER (WHERE route = 'retry') AS n_retry,
       count(*) FILTER (WHERE route IN ('spool_unreachable', 'spool_all_failed')) AS n_spooled,
       count(*) FILTER (WHERE route = 'rejected') AS n_rejected
FROM routed GROUP BY ALL
