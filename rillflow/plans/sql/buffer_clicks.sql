-- Each key's distinct clicks in (client time nulls first, id) order, cut into batches of five.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY view_id
                     ORDER BY received_at, view_time_ms NULLS FIRST, link NULLS FIRST) AS rn FROM page_views)
  WHERE rn = 1
), n AS (
  SELECT event_key, view_id,
         row_number() OVER (PARTITION BY event_key ORDER BY view_time_ms NULLS FIRST, view_id) AS n,
         count(*) OVER (PARTITION BY event_key) AS cnt
  FROM c
)
SELECT event_key, view_id, (n - 1) // 5 AS batch_no, ((n - 1) % 5)::INTEGER AS pos,
       cnt >= ((n - 1) // 5 + 1) * 5 AS flushed
FROM n
