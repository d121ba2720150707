"""Read change topics from a Kafka cluster or a directory of Parquet files.

Both sources return records matching `schemas.RECORD_SCHEMA`, so jobs are source-agnostic.
A stream with a new checkpoint always starts at the earliest retained record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.schemas import RECORD_SCHEMA
from rowtide.session import prepare
from rowtide.storage.paths import SharedPath

# Limit the micro-batch size per core, so progress is committed incrementally when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
BATCH_RECORDS_PER_CORE = 500_000

# By default, Spark silently skips files that are more than a week older than the newest one.
_ANY_FILE_AGE = "36500d"


class TopicSource(Protocol):
    def stream(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        """Return an unbounded stream of the given topics (all topics by default)."""

    def read(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        """Batch-read the records currently in the given topics (all topics by default)."""


@dataclass(frozen=True)
class FolderSource:
    """A topic source backed by a single Parquet file or a directory tree of Parquet files.

    `options` are passed through to Spark's file stream source, for example `maxBytesPerTrigger`.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        records = stream_folder(spark, self.path, RECORD_SCHEMA, **self.options)
        return self._select(records, topics)

    def read(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        reader = (
            prepare(spark)
            .read.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        return self._select(reader.parquet(self.path), topics)

    def _select(self, records: DataFrame, topics: Sequence[str]) -> DataFrame:
        return records.where(F.col("topic").isin(*topics)) if topics else records


@dataclass(frozen=True)
class KafkaSource:
    """A topic source backed by a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector, for example `maxOffsetsPerTrigger`.
    """

    servers: str
    group_prefix: str = "rowtide"
    topic_pattern: str = "[^_].*"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        reader = (
            prepare(spark)
            .readStream.format("kafka")
            .options(**self.stream_options(spark, topics))
        )
        return from_kafka_columns(reader.load())

    def read(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        reader = (
            prepare(spark)
            .read.format("kafka")
            .options(**self.reader_options(spark, topics))
        )
        return from_kafka_columns(reader.load())

    def stream_options(
        self, spark: SparkSession, topics: Sequence[str]
    ) -> dict[str, str]:
        max_offsets = BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
        return {
            "maxOffsetsPerTrigger": str(max_offsets),
            **self.reader_options(spark, topics),
        }

    def reader_options(
        self, spark: SparkSession, topics: Sequence[str]
    ) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": self.topic_pattern}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "groupIdPrefix": self.group_prefix,
            "startingOffsets": "earliest",
            # Split offset ranges so that topics with few or skewed partitions still use all cores.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **subscription,
            **self.options,
        }


def open_source(location: str, **options: str) -> TopicSource:
    """Return a `KafkaSource` for `kafka://host:port[,host:port]`, otherwise a `FolderSource`."""
    if location.startswith("kafka://"):
        return KafkaSource(location.removeprefix("kafka://"), options=options)
    return FolderSource(location, options=options)


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "topic",
        "partition AS partition_no",
        "offset AS log_offset",
        "timestamp AS record_ts",
        "timestampType AS ts_type",
    )


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream the Parquet files at or under `path`, regardless of their modification time."""
    reader = (
        prepare(spark)
        .readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge=_ANY_FILE_AGE)
    )
    if "maxfilespertrigger" not in map(str.lower, options):
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    if SharedPath(spark, path).is_file():
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.options(**options).parquet(path)
