"""Schemas and column lists shared across jobs."""

RECORD_SCHEMA = (
    "msg_key BINARY, msg_value BINARY, topic STRING, partition_no INT, log_offset BIGINT, "
    "record_ts TIMESTAMP, ts_type INT"
)
RECORD_COLUMNS = [
    "msg_key",
    "msg_value",
    "topic",
    "partition_no",
    "log_offset",
    "record_ts",
    "ts_type",
]
PARTITION_COLUMNS = ["topic", "partition_no"]
POSITION_COLUMNS = [*PARTITION_COLUMNS, "log_offset"]

BRONZE_SCHEMA = (
    "id BIGINT, before_json STRING, after_json STRING, source_json STRING, op STRING, "
    "ts_ms BIGINT, ts_us BIGINT, ts_ns BIGINT"
)
BRONZE_COLUMNS = [
    "id",
    "before_json",
    "after_json",
    "source_json",
    "op",
    "ts_ms",
    "ts_us",
    "ts_ns",
]

PROBE_SCHEMA = (
    "probe_id BIGINT, connector STRING, ts TIMESTAMP, service_status INT, connector_status INT, "
    "body STRING, elapsed_ms INT"
)
CONNECTOR_SCHEMA = (
    "connector STRING, cluster_name STRING, db_name STRING, topic_prefix STRING, "
    "table_include_list STRING, slot_name STRING"
)
COMMIT_SCHEMA = "group_name STRING, topic STRING, partition_no INT, next_offset BIGINT, committed_at TIMESTAMP"

CUSTOMERS_TOPIC = "sales.public.customers"
ORDERS_TOPIC = "sales.public.orders"

# Placeholder in the WAL for a large value that an update left unchanged.
UNAVAILABLE_VALUE = "__unavailable_value"
