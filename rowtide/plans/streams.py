"""Stateful streaming jobs that replay the recorded input in three batches.

Each job stops after a batch and resumes from its checkpoint for the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans import inputs
from rowtide.schemas import CUSTOMERS_TOPIC, ORDERS_TOPIC, PROBE_SCHEMA
from rowtide.sources.replay import Replay
from rowtide.sources.tables import load_table
from rowtide.sources.topics import FolderSource, stream_folder
from rowtide.streaming.activity import KeyBursts, TopicGaps
from rowtide.streaming.alerts import HealthAlerts, HealthVerdicts
from rowtide.streaming.counters import WindowTable, change_counts, reject_rates
from rowtide.streaming.enriched_orders import EnrichedOrders
from rowtide.streaming.exactly_once import ChangeDeduplicator, OrdersAfterStatusChange
from rowtide.streaming.hot_keys import HeavyHitters
from rowtide.streaming.replica import Replica, SegmentBalances
from rowtide.streaming.runner import Checkpoint, StreamJob
from rowtide.streaming.typed_table import EvolvingTable


class _LiveTable(Protocol):
    def start(self, stream_df: DataFrame, checkpoint: Checkpoint, /) -> StreamJob: ...

    def read(self) -> DataFrame: ...


_OpenTable = Callable[[SparkSession, str], _LiveTable]


def replica_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into a replica of every keyed table, tolerating late and duplicate events.

    Returns the latest image of each existing row. An older event never overwrites a newer one or
    restores a deleted row.
    """
    return _stream_topics(spark, data_dir, Replica)


def dedupe_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate change events, regardless of how late the duplicates arrive.

    Connectors provide at-least-once delivery, which would cause double counting. Duplicates are
    identified by content and LSN rather than by offset.
    """
    return _stream_topics(spark, data_dir, ChangeDeduplicator)


def change_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by topic and operation in five-minute commit-time windows.

    Counts are persisted to a table, where late events update the window they belong to.
    """
    return _stream_topics(spark, data_dir, WindowTable, aggregate=change_counts)


def reject_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the malformed record rate over one-hour sliding windows and alert when it is high.

    Ingestion continues after rejecting a record, so a broken producer would otherwise go unnoticed.
    An alert requires at least three rejected records and a rate above 5%.
    """
    return _stream_topics(spark, data_dir, WindowTable, aggregate=reject_rates)


def change_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each key's records into bursts with a maximum gap of ten minutes.

    Long, dense bursts indicate rows being updated in a loop. A late record can merge two bursts into
    one.
    """
    return _stream_topics(spark, data_dir, KeyBursts)


def topic_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than 30 minutes in which a topic received no records.

    Change capture can stall while the connector still reports that it is running. A late record
    shortens or removes a gap.
    """
    return _stream_topics(spark, data_dir, TopicGaps)


def approx_hot_keys_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for more than 1% of a topic's records, using bounded state.

    All records for a key go to the same partition, so hot keys cause partition skew. Counts are
    underestimated by at most 0.125% of the topic's record count.
    """
    return _stream_topics(spark, data_dir, HeavyHitters)


def orders_after_customer_change_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Join each customer status change to that customer's orders in the following hour.

    This identifies, for example, orders placed just after a suspension. Each pair is emitted once,
    regardless of which side arrives first.
    """
    return _stream_topics(
        spark, data_dir, OrdersAfterStatusChange, CUSTOMERS_TOPIC, ORDERS_TOPIC
    )


def segment_balances_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update customer counts and balances per segment, starting from the older snapshot.

    Each micro-batch retracts the previous values of updated and deleted rows, so the aggregate never
    needs a full recomputation.
    """
    snapshot_df = load_table(spark, data_dir, "customers_old")
    return _stream_topics(
        spark, data_dir, partial(SegmentBalances, export=snapshot_df), CUSTOMERS_TOPIC
    )


def enriched_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every existing order with current customer attributes, starting from the older snapshot.

    A customer update or delete propagates to all of their stored orders, regardless of arrival order.
    """
    snapshot_df = load_table(spark, data_dir, "customers_old")
    return _stream_topics(
        spark,
        data_dir,
        partial(EnrichedOrders, export=snapshot_df),
        CUSTOMERS_TOPIC,
        ORDERS_TOPIC,
    )


def typed_table_with_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a typed customers table, bootstrapped from bronze, adding and widening columns to match row images.

    Analysts get typed columns without anyone tracking the source schema. Values that do not match their
    column's type are stored as JSON in the `rescued` map, so no data is lost.
    """
    bronze_df = inputs.bronze(spark, data_dir)
    return _stream_topics(
        spark, data_dir, partial(EvolvingTable, bronze=bronze_df), CUSTOMERS_TOPIC
    )


def connector_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-step health check on incoming probes and store one result per probe.

    Uses the same rules as the batch check. Redelivered probes do not produce duplicate results.
    """
    return _stream_probes(spark, data_dir, HealthVerdicts)


def health_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per sustained connector failure and resolve it after a stable recovery.

    Raising or resolving an alert requires two consecutive probes with the same outcome, so a single
    transient failure does not trigger one. Late probes correct the stored alerts.
    """
    return _stream_probes(spark, data_dir, HealthAlerts)


def _stream_probes(
    spark: SparkSession, data_dir: str, table_factory: _OpenTable
) -> DataFrame:
    replay = Replay.in_time_order(inputs.probes(spark, data_dir), "ts")
    return _follow(
        replay, stream_folder(spark, replay.inbox, PROBE_SCHEMA), table_factory
    )


def _stream_topics(
    spark: SparkSession,
    data_dir: str,
    table_factory: _OpenTable,
    *topics: str,
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    replay = inputs.record_replay(spark, data_dir, *topics)
    records = FolderSource(replay.inbox).stream(spark)
    return _follow(replay, aggregate(records) if aggregate else records, table_factory)


def _follow(
    replay: Replay, stream_df: DataFrame, table_factory: _OpenTable
) -> DataFrame:
    work_dir, checkpoint = inputs.work_folder(stream_df.sparkSession, "stream")
    table = table_factory(stream_df.sparkSession, f"{work_dir}/table")
    for _ in replay.deliveries():
        table.start(stream_df, checkpoint).wait()
    return table.read()
