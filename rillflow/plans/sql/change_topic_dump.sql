-- The visits topic from its first record, keys and values as text, one row per stored record.
SELECT DISTINCT ON (topic, topic_partition, record_offset)
  topic, topic_partition, record_offset, TRY(decode(record_key)) AS record_key,
  TRY(decode(record_value)) AS record_value, produced_at
FROM visit_changes WHERE topic = 'cdc1.site_tracking.page_visits'
