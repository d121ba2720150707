"""Tests that capture publishes each change exactly once and in order, for any table schema."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.jobs.capture import (
    CaptureSettings,
    SourceDatabase,
    run_capture,
    run_capture_and_ingest,
)
from rowtide.operators.capture import (
    TableName,
    changes_to_bronze,
    diff_tables,
    log_to_changes,
    snapshot_to_changes,
    to_records,
)
from rowtide.operators.events import Envelope
from rowtide.operators.routing import include_tables, route_topics
from rowtide.sinks.bronze import RecordCounts
from rowtide.sinks.topics import FolderLog, open_target, to_kafka_columns
from rowtide.sources.database import Database
from rowtide.storage.parquet import write_parquet
from rowtide.streaming.capture import ContinuousCapture, InitialSnapshot
from rowtide.streaming.runner import Checkpoint
from tests.builders import (
    CONNECTORS_SCHEMA,
    CUSTOMERS_SCHEMA,
    WAL_CHANGES_SCHEMA,
    START,
    bag,
    collect_sorted_column,
    write_stream_file,
    make_df,
    log_entry,
    get_physical_plan,
    session_settings,
)

SETTINGS = CaptureSettings("sales", " public.customers,, public.customers", "shop")
TABLE = TableName("sales", "public", "customers")
LOG_ENTRIES = [
    log_entry(1, "update", {"id": 3}, {"id": 3, "notes": 'a "b" \\ \n 😀'}),
    log_entry(2, "insert", new={"id": 3}, table="Customers"),
    log_entry(5, "delete", {"id": 3}),
    log_entry(8, "truncate"),
    log_entry(9, "insert", new={"id": 3}),
]


class RecordingTarget(list):
    """Fake target that stores the record count of each publish call."""

    def publish(self, records, snapshot=False, label=""):
        self.append(records.count())


def database(spark, entries, ids=(3, 4)):
    customers = make_df(spark, CUSTOMERS_SCHEMA, ({"id": row_id} for row_id in ids))
    return SourceDatabase(
        {"public.customers": customers},
        START,
        make_df(spark, WAL_CHANGES_SCHEMA, entries),
    )


def get_row_history(spark, topic, row_id):
    """Return (offset, LSN, is_tombstone) for each record with the given id, sorted by offset."""
    return sorted(
        bag(
            topic.read(spark)
            .where(f"id = {row_id}")
            .selectExpr("log_offset", "lsn", "msg_value IS NULL")
        )
    )


@pytest.mark.parametrize(
    "change",
    [
        {"database": ""},
        {"topic_prefix": None},
        {"table_include_list": " , "},
        {"table_include_list": "customers"},
    ],
)
def test_rejects_incomplete_settings(change):
    with pytest.raises(ValueError, match="missing or empty|schema.table"):
        replace(SETTINGS, **change)


def test_rejects_empty_target():
    with pytest.raises(ValueError, match="needs a folder"):
        open_target("")


def test_restart_resumes_log_without_repeating_snapshot(spark, tmp_path):
    topic = FolderLog(f"{tmp_path}/topic")
    run_capture(
        SETTINGS, database(spark, LOG_ENTRIES[:2]), topic, f"{tmp_path}/progress"
    )
    updated_source = database(spark, LOG_ENTRIES * 2, ids=(3, 4, 6))
    run_capture(
        replace(SETTINGS, max_lsn_span=2), updated_source, topic, f"{tmp_path}/progress"
    )
    assert get_row_history(spark, topic, 3) == [
        (0, 0, False),
        (1, 1, False),
        (2, 5, False),
        (3, 5, True),
        (4, 9, False),
    ]
    assert bag(topic.read(spark), "topic") == {("shop.public.customers",): 6}


def test_offsets_are_contiguous_and_in_lsn_order_regardless_of_partitioning(
    spark, tmp_path, as_if_large
):
    entries = [
        log_entry(lsn, "delete", {"id": 3 if lsn % 2 else lsn})
        for lsn in range(200, 0, -1)
    ]
    source, topic = database(spark, entries, ids=range(100)), FolderLog(
        f"{tmp_path}/topic"
    )
    source = replace(
        source, tables={name: df.repartition(5) for name, df in source.tables.items()}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_capture(SETTINGS, source, topic, f"{tmp_path}/progress")
    records = topic.read(spark).orderBy("log_offset").collect()
    assert len(records) == 100 + 2 * 200
    for partition_no in range(topic.partitions):
        partition_rows = [row for row in records if row.partition_no == partition_no]
        assert [row.log_offset for row in partition_rows] == list(
            range(len(partition_rows))
        )
        sort_keys = [(row.lsn, row.msg_value is None) for row in partition_rows]
        assert sort_keys == sorted(sort_keys)


def test_lost_progress_does_not_create_duplicates(spark, tmp_path):
    topic = FolderLog(f"{tmp_path}/topic")
    for attempt in range(2):
        run_capture(
            SETTINGS,
            database(spark, LOG_ENTRIES),
            topic,
            f"{tmp_path}/progress-{attempt}",
        )
    assert topic.read(spark).count() == 6


def test_two_databases_can_share_a_topic(spark, tmp_path):
    topic = FolderLog(f"{tmp_path}/topic")
    for db_name in ("sales", "returns"):
        source = database(spark, [LOG_ENTRIES[0] | {"db_name": db_name}], ids=[3])
        run_capture(
            replace(SETTINGS, database=db_name), source, topic, f"{tmp_path}/{db_name}"
        )
    expected = [(0, "sales", 0), (1, "sales", 1), (2, "returns", 0), (3, "returns", 1)]
    assert sorted(bag(topic.read(spark), "log_offset", "db_name", "lsn")) == expected


def test_missing_snapshot_raises(spark, tmp_path):
    source = database(spark, LOG_ENTRIES[:1])
    topic = RecordingTarget()
    extended_settings = replace(
        SETTINGS, table_include_list="public.customers,public.orders"
    )
    with pytest.raises(ValueError, match="no export and are not declared empty"):
        run_capture(extended_settings, source, topic, str(tmp_path))
    run_capture(SETTINGS, source, topic, str(tmp_path))
    with pytest.raises(ValueError, match="has been followed without"):
        run_capture(
            extended_settings,
            replace(source, empty_tables=["public.orders"]),
            topic,
            str(tmp_path),
        )


def test_backlog_with_sparse_lsns_is_published_in_bounded_batches(spark, tmp_path):
    entries = [LOG_ENTRIES[0] | {"lsn": 10**power} for power in range(12)]
    topic = RecordingTarget()
    run_capture(
        replace(SETTINGS, changes_per_step=4),
        database(spark, entries),
        topic,
        str(tmp_path),
    )
    assert topic == [2, 4, 4, 4]


def test_records_are_not_checkpointed_before_publishing(spark, tmp_path, checkpointed):
    run_capture(
        SETTINGS,
        database(spark, LOG_ENTRIES),
        FolderLog(f"{tmp_path}/topic"),
        f"{tmp_path}/progress",
    )
    assert checkpointed and not any("msg_value" in df.columns for df in checkpointed)


def test_include_list_is_pushed_down_to_scan(spark, tmp_path):
    log_df = write_parquet(
        make_df(spark, WAL_CHANGES_SCHEMA, LOG_ENTRIES), f"{tmp_path}/log"
    )
    plan = get_physical_plan(
        include_tables(log_df, "sales", ["public.customers"]), "formatted"
    )
    assert (
        "EqualTo(schema_name,public)" in plan
        and "EqualTo(table_name,customers)" in plan
    )


def test_rejects_target_without_atomic_rename():
    with pytest.raises(ValueError, match="atomically"):
        open_target("s3a://made-up/topic")


def test_continuous_capture_handles_out_of_order_log_crash_and_new_connector(
    spark, checkpoint, tmp_path, monkeypatch
):
    def make_connectors(*names):
        settings = {
            "db_name": "sales",
            "topic_prefix": "shop",
            "table_include_list": "public.customers",
        }
        return make_df(
            spark,
            CONNECTORS_SCHEMA,
            ({"connector": name, **settings} for name in names),
        )

    def publish_then_fail(
        log, records, snapshot, label, original_publish=FolderLog.publish
    ):
        original_publish(log, records, snapshot, label)
        if not snapshot:
            raise OSError("lost")

    job = ContinuousCapture(spark, f"{tmp_path}/relay")
    log_dir = f"{tmp_path}/log"
    initial_snapshot = InitialSnapshot(
        {TABLE: make_df(spark, CUSTOMERS_SCHEMA, [{"id": 3}])}, START
    )
    write_stream_file(log_dir, LOG_ENTRIES[2:], WAL_CHANGES_SCHEMA)
    with pytest.raises(ValueError, match="no export and is not declared empty"):
        job.start(
            make_connectors("a"),
            replace(initial_snapshot, exports={}),
            log_dir,
            checkpoint,
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FolderLog, "publish", publish_then_fail)
        job.start(make_connectors("a"), initial_snapshot, log_dir, checkpoint).wait()

    running = job.start(
        make_connectors("a", "b"),
        initial_snapshot,
        log_dir,
        Checkpoint(checkpoint.folder, interval="200 milliseconds"),
    )
    try:
        write_stream_file(log_dir, LOG_ENTRIES, WAL_CHANGES_SCHEMA)
        for query in running.queries * 2:
            query.processAllAvailable()
    finally:
        running.stop()
    assert bag(job.ingest.bronze(spark), "op") == dict.fromkeys(
        [("r",), ("u",), ("d",), ("c",)], 2
    )
    assert collect_sorted_column(
        FolderLog(f"{tmp_path}/relay/topics").read(spark), "log_offset"
    ) == list(range(10))


def test_topic_round_trip_matches_direct_conversion(spark, tmp_path):
    source = database(spark, LOG_ENTRIES)
    for _ in range(2):
        bronze, counts = run_capture_and_ingest(
            replace(SETTINGS, envelope=Envelope.WRAPPED), source, str(tmp_path)
        )
    log_changes = log_to_changes(source.log).where(
        "table_name = 'customers' AND op <> 't'"
    )
    all_changes = snapshot_to_changes(
        source.tables["public.customers"], TABLE, START
    ).unionByName(log_changes)
    assert bag(bronze) == bag(changes_to_bronze(all_changes))
    assert counts == RecordCounts(records=6, tombstones=1, accepted=5, rejected=0)


def test_snapshot_supports_arbitrary_schema(spark):
    df = spark.sql(
        """SELECT 5 AS `item.no`, 1.50 AS price, DATE'2025-03-01' AS day, NULL AS nothing,
        map('k', array(named_struct('at', timestamp_micros(-7)))) AS nested,
        TIMESTAMP_NTZ'1970-01-01 00:00:01' AS local"""
    )
    bronze = changes_to_bronze(snapshot_to_changes(df, TABLE, START), key="item.no")
    image = '{"item.no":5,"price":1.50,"day":"2025-03-01","nothing":null,"nested":{"k":[{"at":-7}]},"local":1000000}'
    assert set(bag(bronze, "id", "before_json", "after_json", "op")) == {
        (5, None, image, "r")
    }


def test_key_change_emits_delete_tombstone_and_create(spark):
    changes = route_topics(
        log_to_changes(
            make_df(
                spark,
                WAL_CHANGES_SCHEMA,
                [log_entry(1, "update", {"id": 1}, {"id": 2})],
            )
        )
    )
    records = to_records(changes, split_key_changes=True)
    actual_df = records.selectExpr(
        "seq", "msg_key", "get_json_object(msg_value, '$.payload.op')"
    )
    assert sorted(bag(actual_df)) == [
        (1, '{"id":1}', "d"),
        (2, '{"id":1}', None),
        (3, '{"id":2}', "c"),
    ]


def test_kafka_records_are_in_lsn_order_per_key(spark):
    log_df = make_df(
        spark,
        WAL_CHANGES_SCHEMA,
        [log_entry(lsn, "delete", {"id": 1}) for lsn in (9, 2, 5)],
    )
    kafka_df = to_kafka_columns(
        to_records(route_topics(log_to_changes(log_df))), in_order=True
    )
    lsn_rows = kafka_df.selectExpr(
        "INT(get_json_object(STRING(value), '$.payload.source.lsn'))"
    ).collect()
    assert [row[0] for row in lsn_rows] == [2, None, 5, None, 9, None]


def test_diff_distinguishes_null_from_empty(spark):
    old_df = make_df(
        spark, CUSTOMERS_SCHEMA, [{"id": 1}, {"id": 2, "tags": ["a", "b"]}, {"id": 3}]
    )
    new_rows = [
        {"id": 1, "email": "", "tags": [], "address": {}},
        {"id": 2, "tags": ["b", "a"]},
        {"id": 3},
    ]
    assert collect_sorted_column(
        diff_tables(old_df, make_df(spark, CUSTOMERS_SCHEMA, new_rows)),
        "changed_columns",
    ) == ["email,tags,address", "tags"]


@pytest.mark.parametrize(
    ("ids", "message"), [([1, None], "is null in the new"), ([1, 1], "occurs 2 times")]
)
def test_diff_rejects_null_or_duplicate_keys(spark, ids, message):
    with pytest.raises(ValueError, match=message):
        diff_tables(
            make_df(spark, CUSTOMERS_SCHEMA, [{"id": 1}]),
            make_df(spark, CUSTOMERS_SCHEMA, ({"id": key} for key in ids)),
        )


def test_jdbc_read_is_partitioned_by_key_range():
    # The URL and password are dummy values.
    source = Database(
        "jdbc:postgresql://db.invalid/sales", {"password": "made-up"}, connections=4
    )
    options = source.scan_options("public.customers", "id", 10, 90)
    partitioning = [
        options[name]
        for name in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
    ]
    assert partitioning == ["id", "10", "90", "4"]
    assert "partitionColumn" not in source.scan_options(
        "public.customers", "id", None, None
    )
    assert "made-up" not in repr(source)
    with pytest.raises(ValueError, match="not a plain"):
        source.bounds_options("customers WHERE false", "id")
