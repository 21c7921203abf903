"""Declared schemas of the tables, records and JSON documents the jobs read.

Schemas are always declared, never inferred: the same job then reads a
partial, drifting or empty input with the same result types.
"""

from __future__ import annotations

# One row of the page-visit source table; the key is (visit_id, visit_time).
VISIT_COLUMNS = ["visit_id", "user_id", "visited_page", "visit_time", "device_type", "device_os"]
VISIT_KEY = ["visit_id", "visit_time"]
VISIT_DDL = ("visit_id string, user_id int, visited_page string, visit_time timestamp_ntz, "
             "device_type string, device_os string")

# Row image inside a change envelope; visit_time travels as epoch microseconds.
ROW_IMAGE_TYPE = ("struct<visit_id:string,user_id:int,visited_page:string,visit_time:bigint,"
                  "device_type:string,device_os:string>")
SOURCE_TYPE = ("struct<ts_ms:bigint,snapshot:string,db:string,schema:string,table:string,"
               "txId:bigint,lsn:bigint>")
PAYLOAD_TYPE = (f"struct<op:string,before:{ROW_IMAGE_TYPE},after:{ROW_IMAGE_TYPE},"
                f"source:{SOURCE_TYPE},ts_ms:bigint>")
KEY_TYPE = "struct<visit_id:string,visit_time:bigint>"

# Stored columns of a topic dump: one row per record as a consumer reads it.
TOPIC_RECORD_DDL = ("record_key binary, record_value binary, topic string, topic_partition int, "
                    "record_offset bigint, produced_at timestamp")
RECORD_ID = ["topic", "topic_partition", "record_offset"]

# Click message as the browser sends it.
CLICK_DDL = "link string, time bigint, id string"

TABLE_SCHEMAS = {
    "visit_changes": TOPIC_RECORD_DDL,
    "visit_dump_old": VISIT_DDL,
    "visit_dump_new": VISIT_DDL,
    "page_views": ("view_id string, event_key string, link string, view_time_ms bigint, "
                   "received_at timestamp, referrer string, user_agent string"),
    "gateway_requests": ("request_id string, received_at timestamp, endpoint string, topic string, "
                         "event_key string, body string, broker_reachable boolean"),
    "delivery_acks": ("request_id string, id string, acked_at timestamp, topic string, "
                      "topic_partition int, record_offset bigint"),
    "spool_lines": "spool_file string, topic string, file_mtime timestamp, line_no int, line string",
    "retry_backlog": "event_key string, pos int, payload string, stored_at timestamp",
}

# Spool line: {"key": ..., "value": ...}; both must be JSON strings.
SPOOL_LINE_DDL = "key string, value string"

# Change-feed topic of the page-visit table and the schema it lives in.
VISITS_TOPIC = "cdc1.site_tracking.page_visits"
DEVICE_TYPES = ["tablet", "smartphone", "pc"]
