"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.skew import SizedDataFrame
from rowtide.storage.paths import ManagedFolder
from rowtide.storage.scratch import get_checkpoint_root

# Maximum number of 64-bit words in the join prefilter bitmap, regardless of input size.
SCREEN_WORDS = 1 << 20

Materializer = Callable[[DataFrame], DataFrame]


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(sanitized_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def row_key() -> Column:
    """Hash `doc_id` and `text` into a key that distinguishes documents even with null or duplicate ids."""
    return F.xxhash64("doc_id", "text")


def pack_columns(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `working_columns`."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by `pack_columns` and add `result_columns`, replacing any with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return rows.select(*columns.values())


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(partitions) if partitions.isdigit() else 0,
        spark.sparkContext.defaultParallelism,
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definitions, which a plain broadcast does not serialize."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that truncates lineage by writing Parquet to a shared directory, deleted on exit.

    Unlike checkpoints, these tables are compressed and support column pruning.
    """
    scratch_dir = ManagedFolder(spark, get_checkpoint_root(spark), purpose)

    def write_scratch(rows: DataFrame) -> DataFrame:
        path = str(ManagedFolder(spark, str(scratch_dir), "table"))
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield write_scratch
    finally:
        scratch_dir.remove()


def bounded_sample(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """Sample the `limit` rows with the smallest `key` hash. The result is independent of partitioning.

    Prefiltering on the hash keeps the combined output of all tasks to little more than `limit` rows.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    fraction = (limit + 6 * math.sqrt(limit) + 20) / max(rows.count(), 1)
    return (
        rows.where(normalized_hash <= fraction)
        .orderBy(F.xxhash64(key), *rows.columns)
        .limit(limit)
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to `keys` on `key`, shuffling only the rows that pass a bounded-size bitmap prefilter."""
    return _bitmap_prefilter(rows, keys, key, "left_semi").join(
        keys.select(key).hint("merge"), key, "left_semi"
    )


def flag_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` that is true for the rows `filter_by_keys` would keep."""
    key_flags = (
        keys.select(key).distinct().withColumn(flag_column, F.lit(True)).hint("merge")
    )
    candidates = _bitmap_prefilter(rows, keys, key, "left_semi").join(
        key_flags, key, "left"
    )
    flagged = candidates.unionByName(
        _bitmap_prefilter(rows, keys, key, "left_anti"), allowMissingColumns=True
    )
    return flagged.fillna({flag_column: False})


def sparse_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform a `left` or `left_anti` join against a `table` that matches few of the `rows`.

    The table is broadcast if its measured size is small enough. Otherwise, only rows that pass a bitmap
    prefilter on its join keys are shuffled.
    """
    sized_table = SizedDataFrame.of(table)
    if sized_table.fits_broadcast():
        return rows.join(sized_table.for_join(), key, how)
    joined = _bitmap_prefilter(rows, sized_table.rows, key, "left_semi").join(
        sized_table.for_join(), key, how
    )
    return joined.unionByName(
        _bitmap_prefilter(rows, sized_table.rows, key, "left_anti"),
        allowMissingColumns=True,
    )


def _bitmap_prefilter(
    rows: DataFrame, keys: DataFrame, key: str, how: str
) -> DataFrame:
    hash_expr = f"xxhash64(CAST({key} AS BIGINT))"
    word_idx = F.expr(f"pmod(shiftright({hash_expr}, 6), {SCREEN_WORDS})")
    mask = F.expr(f"shiftleft(1L, CAST({hash_expr} & 63 AS INT))")
    bitmap = keys.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
    return rows.join(
        F.broadcast(bitmap),
        (bitmap["word"] == word_idx) & (bitmap["bits"].bitwiseAND(mask) != 0),
        how,
    )
