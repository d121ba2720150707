"""Replay recorded rows to a streaming job in batches, simulating their original arrival."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from rowtide.storage.paths import ManagedFolder
from rowtide.storage.scratch import get_checkpoint_root


class Replay:
    """Split `rows` into batches using a SQL expression that returns an index from 0 to `count` - 1.

    A stream reading the `inbox` directory receives the batches in order. Rows with different values
    of `lane`, such as a topic partition, are written to separate files.
    """

    def __init__(self, rows: DataFrame, batch_expr: str, count: int, lane: str = "0"):
        self._rows = rows.selectExpr(
            "*", f"{batch_expr} AS delivery", f"{lane} AS lane"
        )
        self._count = count
        self._folder = ManagedFolder(
            rows.sparkSession, get_checkpoint_root(rows.sparkSession), "replay"
        )
        self.inbox = f"{self._folder}/inbox"
        (self._folder / "inbox").make_folder()

    @classmethod
    def in_time_order(
        cls, rows: DataFrame, time_column: str, count: int = 3, lane: str = "0"
    ) -> Replay:
        """Create a replay whose batches cover equal time intervals."""
        micros_expr = f"unix_micros({time_column})"
        min_us, max_us = rows.selectExpr(
            f"min({micros_expr})", f"max({micros_expr})"
        ).first()
        min_us, max_us = min_us or 0, max_us or 0
        return cls(
            rows,
            f"({micros_expr} - {min_us}L) DIV {(max_us - min_us) // count + 1}L",
            count,
            lane,
        )

    def deliveries(self) -> Iterator[int]:
        """Move the next batch into `inbox` on each iteration and yield the number delivered so far.

        The first batch is delivered even if it is empty, so the job can always create its outputs.
        The temporary copy of the rows is deleted after the last iteration.
        """
        staging_dir = self._folder / "waiting"
        self._rows.write.partitionBy("delivery", "lane").parquet(str(staging_dir))
        if not (staging_dir / "delivery=0").exists():
            self._rows.drop("delivery", "lane").limit(0).write.parquet(
                f"{staging_dir}/delivery=0"
            )
        for batch_index in range(self._count):
            batch_dir = staging_dir / f"delivery={batch_index}"
            if batch_dir.exists():
                batch_dir.publish_as(self._folder / f"inbox/delivery-{batch_index}")
            yield batch_index + 1
        self._folder.remove()
