-- Net changes from the old export to the new one, per key (a null visit_time matches a null).
WITH o AS (SELECT DISTINCT * FROM visit_dump_old),
n AS (SELECT DISTINCT * FROM visit_dump_new),
r AS (
  SELECT visit_id, user_id, visited_page, visit_time, device_type, device_os,
         max(in_old) AS in_old, max(in_new) AS in_new
  FROM (SELECT *, 1 AS in_old, 0 AS in_new FROM o UNION ALL SELECT *, 0, 1 FROM n)
  GROUP BY ALL
), st AS (
  SELECT visit_id, visit_time, sum(in_old) AS n_old, sum(in_new) AS n_new, sum(in_old * in_new) AS n_both
  FROM r GROUP BY ALL
), ch AS (SELECT * FROM st WHERE NOT (n_old = n_new AND n_new = n_both)),
t AS (
  SELECT r.*, ch.n_old, ch.n_new,
         struct_pack(visit_id := r.visit_id, user_id := r.user_id, visited_page := r.visited_page,
                     visit_time := r.visit_time, device_type := r.device_type, device_os := r.device_os) AS img
  FROM r JOIN ch ON r.visit_id = ch.visit_id AND r.visit_time IS NOT DISTINCT FROM ch.visit_time
)
SELECT visit_id, visit_time, 'c' AS op, NULL AS before, img AS after FROM t
WHERE NOT (n_old = 1 AND n_new = 1) AND in_new = 1 AND in_old = 0
UNION ALL
SELECT visit_id, visit_time, 'd', img, NULL FROM t
WHERE NOT (n_old = 1 AND n_new = 1) AND in_old = 1 AND in_new = 0
UNION ALL
SELECT visit_id, visit_time, 'u', max(CASE WHEN in_old = 1 THEN img END), max(CASE WHEN in_new = 1 THEN img END)
FROM t WHERE n_old = 1 AND n_new = 1 GROUP BY visit_id, visit_time
UNION ALL
SELECT visit_id, visit_time, NULL, NULL, NULL FROM ch WHERE n_new = 0
