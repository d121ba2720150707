"""Start streaming queries with a checkpoint that is bound to their output."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.storage.folders import BatchFolder
from rowtide.storage.paths import SharedPath
from rowtide.storage.scratch import short_lived_checkpoints
from rowtide.storage.tables import VersionedTable

TRIGGER_INTERVAL = "10 seconds"

# Readers of a table written by a stream can lag this many batches before their files may be deleted.
RETAINED_VERSIONS = 30

_PAIRING_FILE = "_pairing"
_POLL_SECONDS = 1


@dataclass(frozen=True)
class Checkpoint:
    """Checkpoint location and trigger settings for a streaming job.

    By default, the job keeps running and commits a micro-batch every `interval`. With `drain`, it
    processes all available data and stops; the next run resumes from the checkpoint.
    """

    folder: str
    drain: bool = False
    interval: str = TRIGGER_INTERVAL

    def __truediv__(self, name: str) -> Checkpoint:
        return Checkpoint(f"{self.folder}/{name}", self.drain, self.interval)

    def start(self, writer: DataStreamWriter) -> StreamJob:
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        return StreamJob(
            [
                writer.option("checkpointLocation", self.folder)
                .trigger(**trigger)
                .start()
            ]
        )

    def claim(self, spark: SparkSession, *outputs: str) -> None:
        """Bind this checkpoint to its outputs, or raise ValueError if either was used elsewhere.

        Batch IDs are scoped to a checkpoint, and a sink skips IDs it has already committed. A new
        checkpoint with an existing output would therefore silently drop rows, and a new output with
        an existing checkpoint would miss the rows that were already processed.
        """
        checkpoint_path = SharedPath(spark, self.folder)
        token = (checkpoint_path / _PAIRING_FILE).read_text()
        unclaimed_paths = []
        for output_path in (SharedPath(spark, location) for location in outputs):
            if token is not None and (output_path / _PAIRING_FILE).read_text() == token:
                continue
            if output_path.names():
                raise ValueError(
                    f"{output_path} was not written under the checkpoint {checkpoint_path}"
                )
            if (checkpoint_path / "offsets").names():
                raise ValueError(
                    f"the checkpoint {checkpoint_path} was used for another output than {output_path}"
                )
            unclaimed_paths.append(output_path)
        if token is None:
            token = uuid.uuid4().hex
            (checkpoint_path / _PAIRING_FILE).create_text(token)
        for output_path in unclaimed_paths:
            (output_path / _PAIRING_FILE).create_text(token)


@dataclass(frozen=True)
class StreamJob:
    """A group of streaming queries that are awaited and stopped together."""

    queries: list[StreamingQuery]

    def __add__(self, other: StreamJob) -> StreamJob:
        return StreamJob(self.queries + other.queries)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_appending(
    df: DataFrame, output_path: str, checkpoint: Checkpoint, file_format: str
) -> StreamJob:
    """Append a stream to a file sink exactly once. Spark reads a file only after its batch commits."""
    checkpoint.claim(df.sparkSession, output_path)
    return checkpoint.start(
        df.writeStream.format(file_format).option("path", output_path)
    )


def start_applying(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    tables: Sequence[VersionedTable | BatchFolder],
    checkpoint: Checkpoint,
    output_mode: str = "append",
) -> StreamJob:
    """Call `process_batch` with each micro-batch and its ID. The same batch is replayed after a failure."""

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_checkpoints():
            process_batch(batch_df, batch_id)
        for table in tables:
            if isinstance(table, VersionedTable):
                table.discard_own_superseded(RETAINED_VERSIONS)

    checkpoint.claim(df.sparkSession, *(table.path for table in tables))
    return checkpoint.start(
        df.writeStream.outputMode(output_mode).foreachBatch(process_and_clean_up)
    )


def start_upserting(
    df: DataFrame,
    table: VersionedTable,
    checkpoint: Checkpoint,
    reduce_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamJob:
    """Upsert each micro-batch into a table with a `fold`, first applying `reduce_batch` (default: `table.fold`)."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.append((reduce_batch or table.fold)(batch_df), batch_id=batch_id)

    return start_applying(df, upsert_batch, [table], checkpoint)
