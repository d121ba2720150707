"""Archive all topic values, including unparseable ones, as plain text that outlives topic retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.records import decode_values, drop_tombstones
from rowtide.operators.skew import lookup_join
from rowtide.session import prepare
from rowtide.sources.topics import TopicSource
from rowtide.streaming.runner import Checkpoint, StreamJob, start_appending

BYTE_ORDER_MARK = "\ufeff"


def start_archive(
    spark: SparkSession,
    source: TopicSource,
    topics: Sequence[str],
    output: str,
    checkpoint: Checkpoint,
) -> StreamJob:
    """Append each non-null value, followed by a line feed, to UTF-8 text files."""
    values = decode_values(drop_tombstones(source.stream(spark, topics))).select(
        "value_text"
    )
    return start_appending(values, output, checkpoint, file_format="text")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `line` with its `file_name`, splitting on line feeds and preserving carriage returns.

    Spark's line reader strips a leading byte order mark (BOM). If a file's lines add up to fewer bytes
    than its size, the BOM is restored on its first line.
    """
    lines = (
        prepare(spark)
        .read.text(folder, lineSep="\n")
        .selectExpr(
            "value AS line",
            *(
                f"_metadata.{name} AS {name}"
                for name in ("file_name", "file_path", "file_size", "file_block_start")
            ),
            "monotonically_increasing_id() AS place",
        )
    )
    file_stats = lines.groupBy("file_path", "file_size").agg(
        F.expr("sum(octet_length(line) + 1) AS read_size"),
        F.expr("min(IF(file_block_start = 0, place, NULL)) AS place"),
    )
    missing_boms = file_stats.where("read_size < file_size").select(
        "place", F.lit(BYTE_ORDER_MARK).alias("mark")
    )
    return lookup_join(lines, missing_boms, ["place"]).selectExpr(
        "concat_ws('', mark, line) AS line", "file_name"
    )
