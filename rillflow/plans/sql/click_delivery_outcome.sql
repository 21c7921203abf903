-- Every distinct click traced to requests, acks, spool and backlog, with its outcome.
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
), req_ids AS (
  SELECT id, count(DISTINCT request_id) AS n_requests FROM ids WHERE id IS NOT NULL GROUP BY id
), ack_ids AS (
  SELECT id, count(*) AS n_acks
  FROM (SELECT DISTINCT id, topic, topic_partition, record_offset FROM delivery_acks) GROUP BY id
), spool_valid AS (
  SELECT json_extract_string(line, '$.value') AS value FROM spool_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line, '$.key') = 'VARCHAR' AND json_type(line, '$.value') = 'VARCHAR'
             ELSE false END
), spool_ids AS (
  SELECT id, count(*) AS n_spooled FROM (
    SELECT CASE WHEN json_valid(value) AND json_type(value, '$.id') IS NOT NULL AND json_type(value, '$.id') <> 'NULL'
                THEN CASE WHEN json_type(value, '$.id') = 'VARCHAR' THEN json_extract_string(value, '$.id')
                          ELSE json_extract(value, '$.id')::VARCHAR END END AS id
    FROM spool_valid) WHERE id IS NOT NULL GROUP BY id
),
clicks AS (
  SELECT view_id, event_key FROM (
    SELECT *, row_number() OVER (PARTITION BY view_id
                                 ORDER BY received_at, view_time_ms NULLS FIRST, link NULLS FIRST) AS rn
    FROM page_views) WHERE rn = 1
), backlog AS (
  SELECT DISTINCT CASE WHEN json_valid(payload) AND json_type(payload, '$.id') IS NOT NULL
                            AND json_type(payload, '$.id') <> 'NULL'
                       THEN CASE WHEN json_type(payload, '$.id') = 'VARCHAR' THEN json_extract_string(payload, '$.id')
                                 ELSE json_extract(payload, '$.id')::VARCHAR END END AS id
  FROM retry_backlog
), t AS (
  SELECT c.view_id, c.event_key, coalesce(r.n_requests, 0) AS n_requests, coalesce(a.n_acks, 0) AS n_acks,
         coalesce(s.n_spooled, 0) AS n_spooled, b.id IS NOT NULL AS in_backlog
  FROM clicks c
  LEFT JOIN req_ids r ON r.id = c.view_id
  LEFT JOIN ack_ids a ON a.id = c.view_id
  LEFT JOIN spool_ids s ON s.id = c.view_id
  LEFT JOIN backlog b ON b.id = c.view_id
)
SELECT *, CASE WHEN n_acks > 0 THEN 'delivered' WHEN n_spooled > 0 THEN 'spooled'
               WHEN in_backlog THEN 'pending_retry' WHEN n_requests = 0 THEN 'never_sent' ELSE 'lost' END AS outcome
FROM t
