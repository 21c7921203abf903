-- Each client's next request: its retry backlog first, then its pending clicks, for keys that send.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY view_id
                     ORDER BY received_at, view_time_ms NULLS FIRST, link NULLS FIRST) AS rn FROM page_views)
  WHERE rn = 1
), n AS (
  SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY view_time_ms NULLS FIRST, view_id) AS n,
         count(*) OVER (PARTITION BY event_key) AS cnt
  FROM c
), fresh AS (
  SELECT event_key, (n - 1) % 5 AS pos, json_object('link', link, 'time', view_time_ms, 'id', view_id)::VARCHAR AS message
  FROM n WHERE NOT (cnt >= ((n - 1) // 5 + 1) * 5)
), retry AS (
  SELECT event_key, row_number() OVER (PARTITION BY event_key ORDER BY pos) - 1 AS pos, payload AS message
  FROM retry_backlog
), counts AS (
  SELECT coalesce(f.event_key, r.event_key) AS event_key, coalesce(f.n_fresh, 0) AS n_fresh,
         coalesce(r.n_retry, 0) AS n_retry
  FROM (SELECT event_key, count(*) AS n_fresh FROM fresh GROUP BY 1) f
  FULL OUTER JOIN (SELECT event_key, count(*) AS n_retry FROM retry GROUP BY 1) r ON f.event_key = r.event_key
), sending AS (SELECT * FROM counts WHERE n_fresh >= 5 OR (n_retry > 0 AND n_fresh > 0))
SELECT r.event_key, r.pos::INTEGER AS pos, r.message, true AS is_retry FROM retry r JOIN sending s USING (event_key)
UNION ALL
SELECT f.event_key, (s.n_retry + f.pos)::INTEGER, f.message, false FROM fresh f JOIN sending s USING (event_key)
