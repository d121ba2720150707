"""Exactly-once streaming jobs that retain their full history to handle arbitrarily late events.

Without a watermark, a state store would grow unbounded on the executors, and it sends all duplicates of
a key to one task. These jobs keep their state in Parquet instead. Each batch is deduplicated first, then
compared only with the stored rows in its own buckets, so a very late event costs one extra bucket read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import DAY_MS, HOUR_MS
from rowtide.operators.events import LSN, accepted_events
from rowtide.operators.orders import customer_activity, orders_after_changes
from rowtide.operators.skew import SizedDataFrame
from rowtide.schemas import POSITION_COLUMNS
from rowtide.storage.folders import (
    MAX_BUCKETS,
    BatchFolder,
    distinct_buckets,
    range_bucket,
)
from rowtide.storage.paths import SharedPath
from rowtide.storage.scratch import materialize, materialize_with_metrics
from rowtide.streaming.runner import Checkpoint, StreamJob, start_applying

CHANGE_DEDUP_KEY = ["topic", "id", "lsn", "op", "before_json", "after_json"]

# Bucket width is estimated from the first batch's LSN range, with a minimum of 1 GiB of PostgreSQL WAL.
MIN_LSNS_PER_BUCKET = 2**30
OFFSETS_PER_BUCKET = 2**22


def append_unseen(
    folder: BatchFolder, df: DataFrame, batch_id: int, identity: str
) -> None:
    """Append the rows whose `identity` key is not yet in the folder. `df` must already be deduplicated.

    The folder is partitioned by `bucket` and only the batch's buckets are read, so duplicates must share
    a bucket. Small batches are broadcast to avoid shuffling the stored rows.
    """
    if folder.has_batch(batch_id):
        return
    if folder.exists():
        df, metrics = materialize_with_metrics(df, buckets="collect_set(bucket)")
        existing_keys = folder.read(metrics["buckets"]).select(identity)
        incoming_keys = SizedDataFrame.of(df.select(identity))
        if incoming_keys.fits_broadcast():
            # Safe to broadcast: the semi-join result is no larger than the batch's key set.
            existing_keys = F.broadcast(
                existing_keys.join(incoming_keys.for_join(), identity, "left_semi")
            )
        df = df.join(existing_keys, identity, "left_anti").select(*df.columns)
    folder.append(df, batch_id)


class LsnBucketedStore:
    """A deduplication store for `append_unseen`, partitioned by `lsn` range."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = BatchFolder(spark, path, "bucket")
        self._bucket_width = SharedPath(spark, path) / "_lsns_per_bucket"

    def append_unseen(
        self, df: DataFrame, batch_id: int, identity: str, unpositioned: str = "0"
    ) -> None:
        """Append rows not already stored. The SQL expression `unpositioned` gives the bucket for a null `lsn`."""
        if not self._bucket_width.exists():
            span_expr = "percentile_approx(DOUBLE(lsn), 0.95) - percentile_approx(DOUBLE(lsn), 0.05)"
            df, metrics = materialize_with_metrics(
                df, width=f"least(greatest({span_expr}, {MIN_LSNS_PER_BUCKET}), 1e18)"
            )
            self._bucket_width.create_text(str(int(metrics["width"])))
        bucket = F.expr(f"IF(lsn IS NULL, {unpositioned}, {self._bucket()})")
        append_unseen(self.folder, df.withColumn("bucket", bucket), batch_id, identity)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows from the buckets that cover the LSNs in `df`."""
        return self.folder.read(
            distinct_buckets(df.selectExpr(f"{self._bucket()} AS bucket"))
        )

    def _bucket(self) -> str:
        return range_bucket("lsn", int(self._bucket_width.read_text()))


class ChangeDeduplicator:
    """Writes each change exactly once to a plain Parquet folder. Events without an `lsn` are always kept."""

    def __init__(self, spark: SparkSession, folder: str):
        self._delivered = LsnBucketedStore(spark, folder)

    def start(self, records: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        key_expr, position_expr = (
            f"to_json(struct({', '.join(cols)}))"
            for cols in (CHANGE_DEDUP_KEY, POSITION_COLUMNS)
        )
        fingerprint_expr = f"unhex(sha2(IF(lsn IS NULL, {position_expr}, {key_expr}), 256)) AS fingerprint"
        bucket_expr = f"IF(lsn IS NULL, {range_bucket('log_offset', OFFSETS_PER_BUCKET)}, NULL) AS bucket"
        events = accepted_events(records, lsn=LSN).selectExpr(
            *CHANGE_DEDUP_KEY, fingerprint_expr, bucket_expr
        )
        return start_applying(events, self._apply, [self._delivered.folder], checkpoint)

    def read(self) -> DataFrame:
        return self._delivered.folder.read().select(*CHANGE_DEDUP_KEY)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._delivered.append_unseen(
            batch.distinct(), batch_id, identity="fingerprint", unpositioned="bucket"
        )


class OrdersAfterStatusChange:
    """Joins status changes to orders that follow within `within_ms`, emitting each pair once both have arrived."""

    def __init__(self, spark: SparkSession, folder: str, within_ms: int = HOUR_MS):
        self._within_ms = within_ms
        self._activity = BatchFolder(spark, f"{folder}/activity", "bucket")
        self._pairs = BatchFolder(spark, f"{folder}/pairs")

    def start(self, records: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        tables = [self._activity, self._pairs]
        return start_applying(
            customer_activity(records), self._apply, tables, checkpoint
        )

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the pairs first so that a retry still treats this batch's activity as new.
        if self._activity.has_batch(batch_id):
            return
        bucket_expr = range_bucket("at_ms", max(self._within_ms, DAY_MS))
        incoming, metrics = materialize_with_metrics(
            batch.distinct().selectExpr("*", f"{bucket_expr} AS bucket"),
            buckets="collect_set(bucket)",
        )
        buckets_to_read = {
            (bucket + offset) % MAX_BUCKETS
            for bucket in metrics["buckets"]
            for offset in (-1, 0, 1)
        }
        existing_activity = (
            self._activity.read(buckets_to_read)
            if self._activity.exists()
            else incoming.limit(0)
        )
        new_activity = materialize(incoming.subtract(existing_activity))
        if not self._pairs.has_batch(batch_id):
            new_change_pairs = orders_after_changes(
                new_activity, existing_activity.union(new_activity), self._within_ms
            )
            existing_change_pairs = orders_after_changes(
                existing_activity, new_activity, self._within_ms
            )
            self._pairs.append(new_change_pairs.union(existing_change_pairs), batch_id)
        self._activity.append(new_activity, batch_id)
