-- Old export plus the new one, the crawler visit's OS updated, then user 1's rows deleted.
WITH u AS (SELECT * FROM visit_dump_old UNION ALL SELECT * FROM visit_dump_new)
SELECT visit_id, user_id, visited_page, visit_time, device_type,
       CASE WHEN visit_id = 'crawl-session-0000-aa17' THEN 'Ubuntu 24.04 LTS' ELSE device_os END AS device_os
FROM u WHERE NOT coalesce(user_id = 1, false)
