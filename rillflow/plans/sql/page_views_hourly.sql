-- Distinct views and client keys per link and UTC arrival hour of each view's first arrival.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY view_id
                     ORDER BY received_at, view_time_ms NULLS FIRST, link NULLS FIRST) AS rn FROM page_views)
  WHERE rn = 1
)
SELECT link, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour,
       count(*) AS n_views, count(DISTINCT event_key) AS n_keys
FROM c GROUP BY ALL
