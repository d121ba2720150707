"""Write valid events to bronze, and quarantine tombstones and rejected records."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.events import TOMBSTONE
from rowtide.schemas import BRONZE_COLUMNS, RECORD_COLUMNS
from rowtide.storage.folders import BatchFolder

log = logging.getLogger(__name__)


class RecordCounts(NamedTuple):
    records: int = 0
    tombstones: int = 0
    accepted: int = 0
    rejected: int = 0

    def plus(self, other: RecordCounts) -> RecordCounts:
        return RecordCounts(*map(operator.add, self, other))


_COUNT_CONDITIONS = {
    "records": "true",
    "tombstones": f"_dropped.reason = '{TOMBSTONE}'",
    "accepted": "_dropped IS NULL",
    "rejected": f"_dropped.reason <> '{TOMBSTONE}'",
}


class BronzeSink:
    """Plain Parquet sink that writes events to `bronze` and all other records, with a reason, to `quarantine`."""

    def __init__(
        self,
        spark: SparkSession,
        bronze: str,
        quarantine: str,
        partition_by: Sequence[str] = (),
    ):
        self.bronze = BatchFolder(spark, bronze, *partition_by)
        self.quarantine = BatchFolder(spark, quarantine)

    def write(
        self, parsed_df: DataFrame, batch_id: int, extra_columns: Sequence[str] = ()
    ) -> RecordCounts:
        """Write a batch of `parse_records` output, evaluating it only once. Idempotent per `batch_id`.

        Both outputs are staged before either is committed, and bronze is committed last.
        """
        if self.bronze.has_batch(batch_id):
            return RecordCounts()
        dropped_expr = f"IF(reason IS NULL, NULL, struct({', '.join(RECORD_COLUMNS)}, reason)) AS _dropped"
        batch_df = parsed_df.selectExpr(
            *extra_columns, *BRONZE_COLUMNS, dropped_expr
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            observation = Observation()
            observed_df = batch_df.observe(
                observation,
                *(
                    F.count_if(F.expr(condition)).alias(name)
                    for name, condition in _COUNT_CONDITIONS.items()
                ),
            )
            events_df = observed_df.where("_dropped IS NULL").drop("_dropped")
            staged = self.bronze.stage(events_df)
            counts = RecordCounts(**observation.get)
            if counts.accepted < counts.records or not self.quarantine.exists():
                self.quarantine.append(
                    batch_df.where("_dropped IS NOT NULL").select("_dropped.*"),
                    batch_id,
                )
            self.bronze.commit(staged, events_df.schema, batch_id)
        finally:
            batch_df.unpersist()
        log.info("batch %d of %s: %s", batch_id, self.bronze.path, counts)
        return counts
