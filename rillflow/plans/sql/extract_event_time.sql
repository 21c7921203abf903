-- Valid lines with the value's integral time lifted out.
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
)
SELECT spool_file, line_no, event_key, event_time, value FROM t
