-- Keys whose distinct click count is not a multiple of five, with the clicks still waiting.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY view_id
                     ORDER BY received_at, view_time_ms NULLS FIRST, link NULLS FIRST) AS rn FROM page_views)
  WHERE rn = 1
)
SELECT event_key, count(*) AS n_clicks, (count(*) % 5)::INTEGER AS n_pending
FROM c GROUP BY event_key HAVING count(*) % 5 > 0
