-- Every spool line as key and value; lines that are not an object of two strings are corrupt.
WITH p AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj,
         CASE WHEN json_valid(line) THEN json_type(line, '$.key') = 'VARCHAR' AND json_type(line, '$.value') = 'VARCHAR'
              ELSE false END AS ok
  FROM spool_lines
)
SELECT spool_file, line_no, topic, file_mtime,
       CASE WHEN ok THEN json_extract_string(line, '$.key') END AS event_key,
       CASE WHEN ok THEN json_extract_string(line, '$.value') END AS value,
       NOT coalesce(ok, false) AS corrupt
FROM p
