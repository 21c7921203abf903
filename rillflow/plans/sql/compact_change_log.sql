-- Newest record per topic and key bytes; keys whose newest record is a tombstone are dropped.
SELECT topic, TRY(decode(record_key)) AS record_key, topic_partition, record_offset,
       TRY(decode(record_value)) AS record_value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, record_key
                                   ORDER BY topic_partition DESC, record_offset DESC) AS rn
      FROM visit_changes)
WHERE rn = 1 AND record_value IS NOT NULL
