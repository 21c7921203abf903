-- Files of each topic in (mtime, name) order cut into batches of 100; ranks per key within a batch.
WITH p AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj,
         CASE WHEN json_valid(line) THEN json_type(line, '$.key') = 'VARCHAR' AND json_type(line, '$.value') = 'VARCHAR'
              ELSE false END AS ok
  FROM spool_lines
), v AS (
  SELECT spool_file, line_no, topic, file_mtime, json_extract_string(line, '$.key') AS event_key,
         json_extract_string(line, '$.value') AS value
  FROM p WHERE ok
), t AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value, '$.time') IN ('UBIGINT', 'BIGINT')
                 THEN json_extract(value, '$.time')::BIGINT END AS event_time
  FROM v
), files AS (
  SELECT topic, spool_file,
         (row_number() OVER (PARTITION BY topic ORDER BY file_mtime, spool_file) - 1) // 100 AS batch_no
  FROM (SELECT DISTINCT topic, spool_file, file_mtime FROM spool_lines)
)
SELECT t.spool_file, t.line_no, t.topic, t.event_key, t.value, t.event_time, f.batch_no,
       row_number() OVER (PARTITION BY t.topic, t.event_key, f.batch_no
                          ORDER BY t.event_time NULLS FIRST, t.value, t.spool_file, t.line_no) AS rank
FROM t JOIN files f USING (topic, spool_file)
