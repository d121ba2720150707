"""Continuous CDC: connectors stream the database log to topics, which are then ingested into bronze."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.capture import (
    MAX_RECORDS_PER_CHANGE,
    ROW_CHANGE_KINDS,
    TableName,
    log_to_changes,
    snapshot_to_changes,
    to_records,
)
from rowtide.operators.routing import QUALIFIED_TABLE, included_tables
from rowtide.operators.skew import lookup_join
from rowtide.sinks.topics import FolderLog, TopicTarget
from rowtide.sources.topics import FolderSource, TopicSource, stream_folder
from rowtide.storage.paths import SharedPath
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.exactly_once import LsnBucketedStore
from rowtide.streaming.ingest import BronzeIngest
from rowtide.streaming.runner import Checkpoint, StreamJob, start_applying

_TABLE_KEY = ["db_name", "qualified_table"]
_FULL_NAME_EXPR = "concat(db_name, '.', qualified_table)"


@dataclass(frozen=True)
class InitialSnapshot:
    """Table contents as of `taken_at`, the start of the log.

    Every table must appear in `exports` or `empty`, unless `others_are_empty` is set.
    """

    exports: Mapping[TableName, DataFrame]
    taken_at: datetime
    empty: Collection[TableName] = ()
    others_are_empty: bool = False


class ContinuousCapture:
    """Publishes each distinct change once per connector that includes its table, and ingests the topics.

    Log entries may be out of order or duplicated. A connector or table added later is backfilled from its
    snapshot and the log on the next start. Every publish carries an idempotency key, which gives a folder
    log exactly-once delivery. Delivery to a broker, passed as both `target` and `source`, is at-least-once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: TopicTarget | None = None,
        source: TopicSource | None = None,
    ):
        self._spark = spark
        self._target = target or FolderLog(f"{folder}/topics")
        self._name = _hash_name(SharedPath(spark, folder).qualified())
        self._routes = VersionedTable(spark, f"{folder}/routes")
        self._seen = LsnBucketedStore(spark, f"{folder}/seen")
        source = source or FolderSource(f"{folder}/topics")
        self.ingest = BronzeIngest(
            source,
            [],
            f"{folder}/bronze",
            extra_columns=["topic"],
            partition_by=["topic"],
        )

    def start(
        self,
        connectors: DataFrame,
        snapshot: InitialSnapshot,
        log_folder: str,
        checkpoint: Checkpoint,
    ) -> StreamJob:
        """Run capture and ingest until stopped or, with a draining checkpoint, until they have caught up."""
        tables = [self._routes, self._seen.folder]
        (checkpoint / "capture").claim(self._spark, *(table.path for table in tables))
        log = self._spark.read.option("recursiveFileLookup", True).parquet(log_folder)
        self._admit(included_tables(connectors), snapshot, log)
        if isinstance(self._target, FolderLog):
            self._target.create(self._spark)
        log_stream = stream_folder(self._spark, log_folder, log.schema)
        capture_job = start_applying(
            log_stream, self._follow, tables, checkpoint / "capture"
        )
        try:
            if checkpoint.drain:
                capture_job.wait()
            return capture_job + self.ingest.start(self._spark, checkpoint / "ingest")
        except BaseException:
            capture_job.stop()
            raise

    def _admit(
        self, routes: DataFrame, snapshot: InitialSnapshot, log: DataFrame
    ) -> None:
        """Register new routes under a shared `wave` number and backfill them."""
        if self._routes.get_property("catching_up"):
            self._catch_up(snapshot, log)
        new_routes = routes.join(
            self._routes.read(or_empty_like=routes), routes.columns, "left_anti"
        )
        if not snapshot.others_are_empty:
            declared_tables = [
                ".".join(table) for table in (*snapshot.exports, *snapshot.empty)
            ]
            for route in new_routes.where(
                ~F.expr(_FULL_NAME_EXPR).isin(declared_tables)
            ).take(1):
                table = f"{route.db_name}.{route.qualified_table}"
                raise ValueError(
                    f"{route.connector} includes {table}, which has no export and is not declared empty"
                )
        if not (self._routes.exists() and new_routes.isEmpty()):
            wave = self._routes.version
            first_batch_expr = f"{self._seen.folder.last_batch() + 1}L AS first_batch"
            self._routes.append(
                new_routes.selectExpr("*", f"{wave} AS wave", first_batch_expr),
                catching_up=True,
                wave=wave,
            )
            self._catch_up(snapshot, log)

    def _catch_up(self, snapshot: InitialSnapshot, log: DataFrame) -> None:
        wave = self._routes.get_property("wave")
        routes = self._routes.read().where(f"wave = {wave}")
        for table, export in snapshot.exports.items():
            full_name = ".".join(table)
            if (
                topics := _get_table_topics(
                    routes.where(F.expr(_FULL_NAME_EXPR) == full_name)
                )
                .agg(F.collect_list("topic"))
                .first()[0]
            ):
                changes = snapshot_to_changes(
                    export, table, snapshot.taken_at
                ).withColumn("topic", F.explode(F.lit(topics)))
                self._target.publish(
                    to_records(changes),
                    True,
                    f"{self._name}-wave{wave}-{_hash_name(full_name)}",
                )
        if self._seen.folder.exists():
            self._publish(
                _get_row_changes(log).join(
                    self._seen.folder.read(), "lsn", "left_semi"
                ),
                routes,
                f"wave{wave}",
            )
        self._routes.set_properties(catching_up=False)

    def _follow(self, batch: DataFrame, batch_id: int) -> None:
        # Record this batch's new LSNs before publishing so that a retry publishes the same changes.
        lsns = batch.selectExpr("lsn", f"{batch_id}L AS batch_id").distinct()
        self._seen.append_unseen(lsns, batch_id, identity="lsn")
        new_lsns = self._seen.near(lsns).where(f"batch_id = {batch_id}")
        changes = _get_row_changes(batch).join(new_lsns, "lsn", "left_semi")
        self._publish(
            changes,
            self._routes.read().where(f"first_batch <= {batch_id}"),
            f"batch{batch_id}",
        )

    def _publish(
        self, changes: DataFrame, routes: DataFrame, idempotency_key: str
    ) -> None:
        qualified_changes = changes.withColumn(
            "qualified_table", F.expr(QUALIFIED_TABLE)
        )
        routed_changes = lookup_join(
            qualified_changes, _get_table_topics(routes), _TABLE_KEY, "inner"
        )
        records = to_records(
            routed_changes, first_seq=f"turn * {MAX_RECORDS_PER_CHANGE} + 1"
        )
        self._target.publish(records, False, f"{self._name}-{idempotency_key}")


def _get_table_topics(routes: DataFrame) -> DataFrame:
    """Return each route's table and `topic`. Connectors sharing a topic each publish a copy, ordered by `turn`."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_TABLE_KEY)}, topic_prefix ORDER BY connector) - 1"
    return routes.selectExpr(
        *_TABLE_KEY,
        "concat(topic_prefix, '.', qualified_table) AS topic",
        f"{rank_expr} AS turn",
    )


def _get_row_changes(log: DataFrame) -> DataFrame:
    return log_to_changes(log.where(F.col("change_kind").isin(*ROW_CHANGE_KINDS)))


def _hash_name(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()[:12]
