"""Live tables stay correct with out-of-order records and a crash after every commit."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowtide.plans import streams_sql
from rowtide.schemas import CUSTOMERS_TOPIC, ORDERS_TOPIC, PROBE_SCHEMA
from rowtide.sources.tables import DECLARED_SCHEMAS, load_table
from rowtide.sources.topics import FolderSource, stream_folder
from rowtide.storage.folders import IDS_PER_BUCKET
from rowtide.storage.journal import Journal
from rowtide.streaming.activity import KeyBursts, TopicGaps
from rowtide.streaming.alerts import HealthAlerts, HealthVerdicts
from rowtide.streaming.counters import WindowTable, change_counts, reject_rates
from rowtide.streaming.enriched_orders import EnrichedOrders
from rowtide.streaming.exactly_once import (
    MIN_LSNS_PER_BUCKET,
    ChangeDeduplicator,
    OrdersAfterStatusChange,
)
from rowtide.streaming.replica import Replica, SegmentBalances
from rowtide.streaming.runner import Checkpoint
from tests.builders import (
    CUSTOMERS_SCHEMA,
    PROBES_SCHEMA,
    bag,
    collect_sorted_column,
    corrupt_parquet_files,
    write_stream_file,
    event,
    make_df,
    get_physical_plan,
    probe,
    record,
    status,
)
from tests.expected import assert_matches_sql

NUM_BATCHES = 3

# Maps each expected SQL name to the job's table class, input table and optional input transform.
JOBS = {
    "ENRICHED_ORDERS_STREAM": (EnrichedOrders, "topic_records", None),
    "HEALTH_ALERTS_STREAM": (HealthAlerts, "health_probes", None),
    "SEGMENT_BALANCES_STREAM": (
        SegmentBalances,
        "topic_records",
        lambda df: df[df.topic == CUSTOMERS_TOPIC],
    ),
    "ORDERS_AFTER_CUSTOMER_CHANGE_STREAM": (
        OrdersAfterStatusChange,
        "topic_records",
        None,
    ),
    "CHANGE_COUNTS_STREAM": (WindowTable, "topic_records", change_counts),
    "REJECT_RATE_STREAM": (WindowTable, "topic_records", reject_rates),
    "REPLICA_UPSERT_STREAM": (Replica, "topic_records", None),
    "DEDUPE_EVENTS_STREAM": (ChangeDeduplicator, "topic_records", None),
    "CHANGE_BURSTS_STREAM": (KeyBursts, "topic_records", None),
    "TOPIC_SILENCE_STREAM": (TopicGaps, "topic_records", None),
    "CONNECTOR_HEALTH_STREAM": (HealthVerdicts, "health_probes", None),
}


class PlannedCrash(Exception):
    pass


def make_crashing_journal_add():
    """Return a `Journal.add` replacement that crashes after the first commit of each batch to each table."""
    original_add, crashed_batches = Journal.add, set()

    def add(journal, entry):
        original_add(journal, entry)
        batch_key = journal.folder, entry["properties"].get("batch_id")
        if batch_key not in crashed_batches:
            crashed_batches.add(batch_key)
            raise PlannedCrash("PlannedCrash")

    return add


def run_with_restarts(open_table, stream_df, checkpoint):
    crash_count = 0
    while True:
        try:
            open_table().start(stream_df, checkpoint).wait()
            return crash_count
        except (PlannedCrash, StreamingQueryException) as error:
            if "PlannedCrash" not in str(error):
                raise
            crash_count += 1


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, tmp_path_factory):
    """Return futures for the final rows of the selected jobs, which run concurrently to save time."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]

    def run_job(name, folder):
        table_class, input_name, transform = JOBS[name]
        export_args = (
            [load_table(spark, odd_dir, "customers_old")]
            if table_class in (SegmentBalances, EnrichedOrders)
            else []
        )
        open_table = partial(table_class, spark, f"{folder}/table", *export_args)
        input_table = pq.read_table(f"{odd_dir}/{input_name}.parquet")
        for batch_index in range(NUM_BATCHES):
            write_stream_file(
                f"{folder}/inbox",
                input_table.to_pylist()[batch_index::NUM_BATCHES],
                input_table.schema,
            )
            stream_df = stream_folder(
                spark, f"{folder}/inbox", DECLARED_SCHEMAS[input_name]
            )
            checkpoint = Checkpoint(f"{folder}/checkpoint", drain=True)
            assert (
                run_with_restarts(
                    open_table,
                    transform(stream_df) if transform else stream_df,
                    checkpoint,
                )
                > 0
            )
        return open_table().read().toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(Journal, "add", make_crashing_journal_add())
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp("live"))
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_with_out_of_order_records_and_crashes(
    outcomes, odd_dir, name
):
    assert_matches_sql(outcomes[name].result(), getattr(streams_sql, name), odd_dir)


def test_alerts_span_long_gaps_and_are_retracted_by_late_probes(
    spark, checkpoint, tmp_path
):
    alerts = HealthAlerts(spark, f"{tmp_path}/alerts")
    states = []
    week_minutes = 7 * 24 * 60
    batches = [
        [(0, None)],
        [(week_minutes, None), (week_minutes + 1, status())],
        [(week_minutes + 2, status())],
        [(5, status())],
    ]
    for probes in batches:
        write_stream_file(
            f"{tmp_path}/probes",
            [probe(minute, body) for minute, body in probes],
            PROBES_SCHEMA,
        )
        alerts.start(
            stream_folder(spark, f"{tmp_path}/probes", PROBE_SCHEMA), checkpoint
        ).wait()
        states.append(sorted(bag(alerts.read(), "probe_id", "alert")))
    assert states == [
        [],
        [(week_minutes, "raised")],
        [(week_minutes, "raised"), (week_minutes + 2, "resolved")],
        [],
    ]


def test_late_record_merges_two_bursts(spark, checkpoint, tmp_path):
    bursts = KeyBursts(spark, f"{tmp_path}/bursts")
    burst_sizes = []
    for minutes in ([0, 20], [10]):
        write_stream_file(
            f"{tmp_path}/topic",
            [record(minute, None, key=b"k", minute=minute) for minute in minutes],
        )
        bursts.start(FolderSource(f"{tmp_path}/topic").stream(spark), checkpoint).wait()
        burst_sizes.append(collect_sorted_column(bursts.read(), "records"))
    assert burst_sizes == [[1, 1], [3]]


def test_late_duplicate_reads_only_its_own_bucket(spark, checkpoint, tmp_path):
    def process_batch(*buckets):
        write_stream_file(
            f"{tmp_path}/topic",
            [record(0, event(1, bucket * MIN_LSNS_PER_BUCKET)) for bucket in buckets],
        )
        stream_df = FolderSource(f"{tmp_path}/topic").stream(spark)
        ChangeDeduplicator(spark, f"{tmp_path}/feed").start(
            stream_df, checkpoint
        ).wait()

    process_batch(0)
    process_batch(0, 1)
    assert collect_sorted_column(spark.read.parquet(f"{tmp_path}/feed"), "bucket") == [
        0,
        1,
    ]
    corrupt_parquet_files(f"{tmp_path}/feed/bucket=1")
    process_batch(0, 2)
    assert [
        spark.read.parquet(f"{tmp_path}/feed/bucket={bucket}").count()
        for bucket in (0, 2)
    ] == [1, 1]


def test_customer_change_reads_only_affected_order_buckets(
    spark, checkpoint, checkpointed, tmp_path
):
    ann, bob, ann_order, reassigned_order, bob_order = (
        bucket * IDS_PER_BUCKET for bucket in range(1, 6)
    )
    export_df = make_df(
        spark,
        CUSTOMERS_SCHEMA,
        [{"id": ann, "full_name": "Ann"}, {"id": bob, "full_name": "Bob"}],
    )

    def process_batch(topic, *events):
        write_stream_file(
            f"{tmp_path}/topic",
            [record(change["source"]["lsn"], change, topic=topic) for change in events],
        )
        table = EnrichedOrders(spark, f"{tmp_path}/table", export_df)
        table.start(FolderSource(f"{tmp_path}/topic").stream(spark), checkpoint).wait()
        return dict(table.read().select("order_id", "full_name").collect())

    orders = [(ann_order, ann), (reassigned_order, bob), (bob_order, bob)]
    process_batch(
        ORDERS_TOPIC,
        *(
            event(order, lsn, customer_id=customer)
            for lsn, (order, customer) in enumerate(orders)
        ),
    )
    assert process_batch(ORDERS_TOPIC, event(reassigned_order, 3, customer_id=ann)) == {
        ann_order: "Ann",
        reassigned_order: "Ann",
        bob_order: "Bob",
    }
    checkpointed.clear()
    assert process_batch(CUSTOMERS_TOPIC, event(ann, 4, full_name="Anna")) == {
        ann_order: "Anna",
        reassigned_order: "Anna",
        bob_order: "Bob",
    }
    physical_plans = "".join(get_physical_plan(df, "formatted") for df in checkpointed)
    assert set(re.findall(r"(?:EqualTo|In)\(bucket, ?\[?([0-9,]+)", physical_plans)) - {
        "4,3",
        "3,4",
    } == {"1"}
    assert all(
        "(bucket," in pushed_filters
        for pushed_filters in re.findall(r"PushedFilters: .*", physical_plans)
    )
