"""Publish change records to a partitioned log: a Kafka cluster or a directory of Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.sequences import (
    NumberedRows,
    Sequences,
    add_row_numbers,
    sum_before,
)
from rowtide.operators.skew import SizedDataFrame, lookup_join
from rowtide.schemas import PARTITION_COLUMNS, POSITION_COLUMNS, RECORD_SCHEMA
from rowtide.storage.parquet import empty_dataframe, write_parquet
from rowtide.storage.paths import ManagedFolder, SharedPath
from rowtide.storage.scratch import materialize, materialize_with_metrics

DEFAULT_PARTITIONS = 3

_PUBLICATION_PREFIX = "records-"
# Log readers skip this subdirectory of a batch because its name starts with an underscore.
_END_OFFSETS_FOLDER = "_ends/partitions"
_END_OFFSETS_SCHEMA = "topic STRING, partition_no INT, log_offset BIGINT, db_name STRING, lsn BIGINT, snapshot BOOLEAN"

# These stores rename a directory by copying its files, so readers could see a partially published batch.
_COPY_ON_RENAME_SCHEMES = (
    "s3://",
    "s3a://",
    "s3n://",
    "gs://",
    "oss://",
    "wasb://",
    "wasbs://",
)


class TopicTarget(Protocol):
    def publish(
        self, records: DataFrame, snapshot: bool = False, label: str = ""
    ) -> None:
        """Append the output of `capture.to_records`, preserving record order per key.

        `label` is an idempotency key for this batch, which lets a target detect redelivery.
        """


@dataclass(frozen=True)
class FolderLog:
    """A directory-backed log that `FolderSource` can read as a stream.

    In addition to the record columns, it stores each record's `id`, `db_name`, `lsn` and `snapshot` flag.
    Each published batch is a numbered directory that also stores every partition's end offset and its
    high-water mark per source database. This avoids scanning the log on publish and makes retries idempotent.
    """

    path: str
    partitions: int = DEFAULT_PARTITIONS

    def __post_init__(self) -> None:
        if not (self.path or "").strip() or self.partitions < 1:
            raise ValueError("a log needs a folder and at least one partition")
        if self.path.lower().startswith(_COPY_ON_RENAME_SCHEMES):
            raise ValueError(
                f"a log needs a file system that renames folders atomically, unlike {self.path}"
            )

    def create(self, spark: SparkSession) -> None:
        """Create the directory if needed, so consumers can start before the first record arrives."""
        SharedPath(spark, self.path).make_folder()

    def read(self, spark: SparkSession) -> DataFrame:
        schema = (
            f"{RECORD_SCHEMA}, id BIGINT, db_name STRING, lsn BIGINT, snapshot BOOLEAN"
        )
        if not SharedPath(spark, self.path).exists():
            return empty_dataframe(spark, schema)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def publish(
        self, records: DataFrame, snapshot: bool = False, label: str = ""
    ) -> None:
        """Assign each new record the next offset in its partition and commit the batch atomically.

        With a `label`, the whole batch is written unless that label was already published. Without one,
        records must arrive in log order and are deduplicated against their database's high-water mark.
        """
        spark = records.sparkSession
        log_dir = SharedPath(spark, self.path)
        published = [
            name for name in log_dir.names() if name.startswith(_PUBLICATION_PREFIX)
        ]
        suffix = f"-{label}" if label else ""
        if label and any(name.endswith(suffix) for name in published):
            return
        if published:
            end_offsets = spark.read.schema(_END_OFFSETS_SCHEMA).parquet(
                f"{log_dir}/{published[-1]}/{_END_OFFSETS_FOLDER}"
            )
        else:
            end_offsets = _partition_end_offsets(self.read(spark))
        end_offsets = SizedDataFrame.of(end_offsets)
        new_df = self._placed(
            records,
            end_offsets,
            "false" if label else "has_snapshot" if snapshot else "lsn <= last_lsn",
        )
        if not (numbered := _number_records(new_df, snapshot)).total:
            return
        # Offsets are computed from a narrow projection, so records are encoded and written once. Only a
        # non-deterministic source, such as a live table, has to be materialized first.
        if not (staging_dir := self._write(numbered, end_offsets, snapshot)):
            staging_dir = self._write(
                _number_records(materialize(new_df), snapshot), end_offsets, snapshot
            )
        batch_number = int(published[-1].split("-")[1]) + 1 if published else 1
        staging_dir.publish_as(
            log_dir / f"{_PUBLICATION_PREFIX}{batch_number:012d}{suffix}"
        )

    def _placed(
        self, records: DataFrame, end_offsets: SizedDataFrame, is_duplicate: str
    ) -> DataFrame:
        """Drop already published records, and add `partition_no` and that partition's `last_offset`."""
        assigned_df = records.selectExpr(
            "*", f"INT(coalesce(pmod(id, {self.partitions}), 0)) AS partition_no"
        )
        if not end_offsets.count:
            return assigned_df.selectExpr("*", "BIGINT(NULL) AS last_offset")
        progress = end_offsets.renamed(
            *PARTITION_COLUMNS, "own_offset", "db_name", "last_lsn", "has_snapshot"
        )
        new_df = lookup_join(
            assigned_df, progress, [*PARTITION_COLUMNS, "db_name"]
        ).where(f"NOT coalesce({is_duplicate}, false)")
        offsets_df = end_offsets.rows.groupBy(*PARTITION_COLUMNS).agg(
            F.expr("max(log_offset) AS last_offset")
        )
        return lookup_join(
            new_df,
            SizedDataFrame(offsets_df, end_offsets.count, end_offsets.size),
            PARTITION_COLUMNS,
        )

    def _write(
        self, numbered: NumberedRows, end_offsets: SizedDataFrame, snapshot: bool
    ) -> ManagedFolder | None:
        """Write a batch to a hidden staging directory and return it, or None on a row count mismatch."""
        staging_dir = ManagedFolder(numbered.rows.sparkSession, self.path, "_pending")
        observation = Observation()
        df = numbered.rows.observe(
            observation, F.expr("count(*) AS rows"), F.expr("count(number) AS numbered")
        )
        written_df = write_parquet(_to_storage_columns(df, snapshot), str(staging_dir))
        if set(observation.get.values()) != {numbered.total}:
            staging_dir.remove()
            return None
        _partition_end_offsets(written_df, end_offsets.rows).write.parquet(
            f"{staging_dir}/{_END_OFFSETS_FOLDER}"
        )
        return staging_dir


def _number_records(records: DataFrame, snapshot: bool) -> NumberedRows:
    """Add `number`, each record's zero-based row number within its topic partition."""
    if snapshot:
        # A snapshot has one record per key, so there is no order to preserve and it is never shuffled.
        return add_row_numbers(records, PARTITION_COLUMNS, ["id"])
    order_by = ["lsn", "seq", "db_name"]
    positions_df, metrics = materialize_with_metrics(
        records.select(*PARTITION_COLUMNS, *order_by), count="count(*)"
    )
    index_df = (
        Sequences.of(positions_df, PARTITION_COLUMNS, order_by, metrics["count"])
        .scan(number=sum_before("1"))
        .rows
    )
    # The records are already partitioned by LSN, so joining on it alone avoids shuffling them.
    map_key = "struct(topic, seq, db_name)"
    index_df = index_df.groupBy("lsn").agg(
        F.expr(f"map_from_entries(collect_list(struct({map_key}, number))) AS numbers")
    )
    numbered_df = records.join(index_df.hint("merge"), "lsn", "left").withColumn(
        "number", F.expr(f"numbers[{map_key}]")
    )
    return NumberedRows(numbered_df, metrics["count"])


def _to_storage_columns(numbered_df: DataFrame, snapshot: bool) -> DataFrame:
    return numbered_df.selectExpr(
        "BINARY(msg_key) AS msg_key",
        "BINARY(msg_value) AS msg_value",
        *PARTITION_COLUMNS,
        "coalesce(last_offset + 1, 0) + number AS log_offset",
        "record_ts",
        "0 AS ts_type",
        "BIGINT(id) AS id",
        "db_name",
        "lsn",
        f"{snapshot} AS snapshot",
    )


def _partition_end_offsets(
    records: DataFrame, previous_offsets: DataFrame | None = None
) -> DataFrame:
    """Return the last offset, last change LSN and whether a snapshot exists, per partition and database."""
    offsets_df = records.selectExpr(
        *POSITION_COLUMNS, "db_name", "IF(snapshot, NULL, lsn) AS lsn", "snapshot"
    )
    if previous_offsets is not None:
        offsets_df = offsets_df.unionByName(previous_offsets)
    max_exprs = (F.max(name).alias(name) for name in ("log_offset", "lsn", "snapshot"))
    return (
        offsets_df.groupBy(*PARTITION_COLUMNS, "db_name")
        .agg(*max_exprs)
        .select(*offsets_df.columns)
    )


@dataclass(frozen=True)
class KafkaTarget:
    """A Kafka sink with at-least-once delivery. Offsets are assigned by the brokers.

    Kafka preserves order per key only within a single producer, so each call sends all of a key's
    log records from one task. Capture limits the load on that task by publishing in batches.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(
        self, records: DataFrame, snapshot: bool = False, label: str = ""
    ) -> None:
        writer = to_kafka_columns(records, in_order=not snapshot).write.format("kafka")
        writer.options(
            **{"kafka.bootstrap.servers": self.servers, **self.options}
        ).save()


def open_target(location: str) -> TopicTarget:
    """Return a `KafkaTarget` for `kafka://host:port[,host:port]`, otherwise a `FolderLog`."""
    if location.startswith("kafka://"):
        return KafkaTarget(location.removeprefix("kafka://"))
    return FolderLog(location)


def to_kafka_columns(records: DataFrame, in_order: bool) -> DataFrame:
    if in_order:
        # Records with a null key need no ordering, so distribute them by LSN instead.
        partition_key = F.expr("coalesce(id, lsn)")
        records = records.repartition("topic", partition_key).sortWithinPartitions(
            "lsn", "seq"
        )
    return records.selectExpr(
        "topic", "CAST(msg_key AS BINARY) AS key", "CAST(msg_value AS BINARY) AS value"
    )
