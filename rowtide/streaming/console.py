"""Tail a topic on the console."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.operators.records import decode_values, drop_tombstones, label_records
from rowtide.schemas import POSITION_COLUMNS
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.runner import Checkpoint, StreamJob, start_applying

LINES_PER_BATCH = 10


def value_lines(records: DataFrame) -> DataFrame:
    """Return the position and decoded value of each non-tombstone record."""
    return decode_values(drop_tombstones(records)).select(
        *POSITION_COLUMNS, "value_text"
    )


def labelled_lines(records: DataFrame) -> DataFrame:
    """Return the position and label of every record."""
    return label_records(records).select(*POSITION_COLUMNS, "label")


def start_console_sink(
    lines: DataFrame,
    checkpoint: Checkpoint,
    transcript: VersionedTable | None = None,
    lines_per_batch: int = LINES_PER_BATCH,
) -> StreamJob:
    """Print up to `lines_per_batch` untruncated lines per batch, and append all lines to `transcript` if given.

    Spark's built-in console sink collects the whole batch on the driver; this fetches only the
    lines that it prints.
    """

    def print_batch(batch: DataFrame, batch_id: int) -> None:
        if transcript and not transcript.has_batch(batch_id):
            batch = transcript.append(batch, batch_id=batch_id)
        for topic, partition_no, log_offset, text in batch.take(lines_per_batch):
            print(f"{topic}[{partition_no}]@{log_offset} {text}", flush=True)

    return start_applying(
        lines, print_batch, [transcript] if transcript else [], checkpoint
    )
