"""Test data builders and helpers for inspecting results. All names and values are synthetic."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.functions.times import epoch_millis, utc_datetime
from rowtide.operators.skew import SPLIT_FROM_SETTING
from rowtide.schemas import CUSTOMERS_TOPIC

START = utc_datetime(2025, 3, 9)
START_MS = epoch_millis(START)

# Force the large-data code paths on small inputs: split hot keys and disable automatic broadcast joins.
LARGE_DATA_CONF = {
    SPLIT_FROM_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_BYTES = pa.binary()
_TIME = pa.timestamp("us", "UTC")


def _build_schema(**types):
    return pa.schema(list(types.items()))


RECORDS_SCHEMA = _build_schema(
    msg_key=_BYTES,
    msg_value=_BYTES,
    topic=_TEXT,
    partition_no=_INT,
    log_offset=_LONG,
    record_ts=_TIME,
    ts_type=_INT,
)
BRONZE_HISTORY_SCHEMA = _build_schema(
    id=_LONG,
    before_json=_TEXT,
    after_json=_TEXT,
    source_json=_TEXT,
    op=_TEXT,
    ts_ms=_LONG,
    ts_us=_LONG,
    ts_ns=_LONG,
)
CUSTOMERS_SCHEMA = _build_schema(
    id=_LONG,
    full_name=_TEXT,
    email=_TEXT,
    country=_TEXT,
    segment=_TEXT,
    status=_TEXT,
    balance_cents=_LONG,
    tags=pa.list_(_TEXT),
    address=pa.struct(_build_schema(city=_TEXT, postcode=_TEXT)),
    notes=_TEXT,
    updated_at=_TIME,
)
WAL_CHANGES_SCHEMA = _build_schema(
    lsn=_LONG,
    tx_id=_LONG,
    commit_ts=_TIME,
    db_name=_TEXT,
    schema_name=_TEXT,
    table_name=_TEXT,
    change_kind=_TEXT,
    old_row=pa.struct(CUSTOMERS_SCHEMA),
    new_row=pa.struct(CUSTOMERS_SCHEMA),
)
PROBES_SCHEMA = _build_schema(
    probe_id=_LONG,
    connector=_TEXT,
    ts=_TIME,
    service_status=_INT,
    connector_status=_INT,
    body=_TEXT,
    elapsed_ms=_INT,
)
CONNECTORS_SCHEMA = _build_schema(
    connector=_TEXT,
    cluster_name=_TEXT,
    db_name=_TEXT,
    topic_prefix=_TEXT,
    table_include_list=_TEXT,
    slot_name=_TEXT,
)
COMMITS_SCHEMA = _build_schema(
    group_name=_TEXT,
    topic=_TEXT,
    partition_no=_INT,
    next_offset=_LONG,
    committed_at=_TIME,
)


def compact(value):
    return (
        None
        if value is None
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def event(row_id, lsn, op="u", minute=0, **fields):
    """Build the CDC envelope for a single row change."""
    image = {"id": row_id, **fields}
    source = {"lsn": lsn, "ts_ms": START_MS + minute * 60_000}
    return {
        "before": image if op == "d" else None,
        "after": None if op == "d" else image,
        "source": source,
        "op": op,
    }


def record(offset, value, key=None, minute=0, topic=CUSTOMERS_TOPIC, partition=0):
    """Build a Kafka record. An envelope is wrapped in a payload and serialized; bytes and None pass through."""
    msg_value = (
        compact({"payload": value}).encode() if isinstance(value, dict) else value
    )
    return dict(
        zip(
            RECORDS_SCHEMA.names,
            [
                key,
                msg_value,
                topic,
                partition,
                offset,
                START + timedelta(minutes=minute),
                0,
            ],
        )
    )


def bronze_row(envelope, ts_ms=None):
    json_fields = {
        f"{name}_json": compact(envelope[name])
        for name in ("before", "after", "source")
    }
    return {
        "id": (envelope["after"] or envelope["before"])["id"],
        **json_fields,
        "op": envelope["op"],
        "ts_ms": ts_ms,
    }


def log_entry(lsn, kind, old=None, new=None, table="customers"):
    return dict(
        zip(
            WAL_CHANGES_SCHEMA.names,
            [
                lsn,
                lsn,
                START + timedelta(seconds=lsn),
                "sales",
                "public",
                table,
                kind,
                old,
                new,
            ],
        )
    )


def status(connector_state="RUNNING", *task_states, trace=None):
    tasks = [
        {"id": task_id, "state": state, "trace": trace}
        for task_id, state in enumerate(task_states)
    ]
    return compact({"connector": {"state": connector_state}, "tasks": tasks})


def probe(
    probe_id, body, connector="sales-main", minute=None, codes=(200, 200), elapsed_ms=20
):
    ts = START + timedelta(minutes=probe_id if minute is None else minute)
    return dict(
        zip(PROBES_SCHEMA.names, [probe_id, connector, ts, *codes, body, elapsed_ms])
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def make_topic_df(spark, *values):
    return make_df(
        spark,
        RECORDS_SCHEMA,
        (record(offset, value) for offset, value in enumerate(values)),
    )


def make_bronze_df(spark, *envelopes):
    return make_df(spark, BRONZE_HISTORY_SCHEMA, map(bronze_row, envelopes))


def write_stream_file(source_dir, rows, schema=RECORDS_SCHEMA):
    """Atomically add a Parquet file to a streaming source directory by writing a hidden file and renaming it."""
    Path(source_dir).mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), f"{source_dir}/_arriving")
    Path(source_dir, "_arriving").rename(f"{source_dir}/{uuid.uuid4().hex}.parquet")


def bag(df, *columns):
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted_column(df, column_name):
    """Return the values of a column in sorted order."""
    return sorted(row[0] for row in df.select(column_name).collect())


def corrupt_parquet_files(directory):
    """Overwrite all Parquet files under a directory with invalid bytes so that reading them fails."""
    files = list(Path(directory).rglob("*.parquet"))
    assert files
    for path in files:
        path.write_bytes(b"corrupted on purpose")


def get_physical_plan(df, mode="simple"):
    """Return the `explain` output as a string. Capturing stdout would interleave plans from parallel tests."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
