-- Per topic: files, lines, valid lines, distinct keys and the file time range.
WITH p AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj,
         CASE WHEN json_valid(line) THEN json_type(line, '$.key') = 'VARCHAR' AND json_type(line, '$.value') = 'VARCHAR'
              ELSE false END AS ok
  FROM spool_lines
)
SELECT topic, count(DISTINCT spool_file) AS n_files, count(*) AS n_lines,
       count(*) FILTER (WHERE ok) AS n_valid_lines,
       count(DISTINCT CASE WHEN ok THEN json_extract_string(line, '$.key') END) AS n_keys,
       min(file_mtime) AS oldest_mtime, max(file_mtime) AS newest_mtime
FROM p GROUP BY topic
