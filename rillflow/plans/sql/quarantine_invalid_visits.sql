-- Rows of the new export that break a rule, each with its sorted codes (the quarantine).
WITH dup AS (
    SELECT visit_id, visit_time FROM visit_dump_new
    WHERE visit_id IS NOT NULL AND visit_time IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
), checked AS (
  SELECT v.visit_id, v.user_id, v.visited_page, v.visit_time, v.device_type, v.device_os,
    list_sort(list_filter([
      CASE WHEN v.visit_id IS NULL THEN 'null_visit_id' END,
      CASE WHEN v.user_id IS NULL THEN 'null_user_id' END,
      CASE WHEN v.visited_page IS NULL THEN 'null_visited_page' END,
      CASE WHEN v.visit_time IS NULL THEN 'null_visit_time' END,
      CASE WHEN v.device_type IS NULL THEN 'null_device_type' END,
      CASE WHEN v.device_os IS NULL THEN 'null_device_os' END,
      CASE WHEN v.device_type NOT IN ('tablet', 'smartphone', 'pc') THEN 'bad_device_type' END,
      CASE WHEN length(v.visit_id) > 40 THEN 'long_visit_id' END,
      CASE WHEN length(v.visited_page) > 20 THEN 'long_visited_page' END,
      CASE WHEN length(v.device_os) > 100 THEN 'long_device_os' END,
      CASE WHEN d.visit_id IS NOT NULL THEN 'duplicate_key' END], lambda x: x IS NOT NULL)) AS violations
  FROM visit_dump_new v
  LEFT JOIN dup d ON v.visit_id = d.visit_id AND v.visit_time = d.visit_time
  )
SELECT * FROM checked WHERE len(violations) > 0
