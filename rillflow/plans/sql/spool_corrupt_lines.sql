-- Lines that cannot be replayed, with the reason.
WITH p AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj,
         CASE WHEN json_valid(line) THEN json_type(line, '$.key') = 'VARCHAR' AND json_type(line, '$.value') = 'VARCHAR'
              ELSE false END AS ok
  FROM spool_lines
)
SELECT spool_file, line_no, topic,
       CASE WHEN NOT coalesce(is_obj, false) THEN 'not_json' ELSE 'bad_fields' END AS reason, line
FROM p WHERE NOT coalesce(ok, false)
