"""Joins and aggregations that keep tasks balanced when keys are skewed."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from rowtide.functions.documents import quote
from rowtide.storage.scratch import materialize_with_metrics

SLICES_PER_TASK = 4
MAX_SLICES = 4096
SAMPLED_ROWS_PER_SLICE = 32

# Splitting a key costs extra passes, which only pay off for inputs with more rows than this.
SPLIT_FROM_SETTING = "spark.rowtide.splitHotKeysFromRows"
DEFAULT_SPLIT_FROM_ROWS = 65_536

Position = tuple[int | None, ...]


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys whose rows exceed one slice of the input, detected by sampling.

    Regardless of input size, the sample is capped at about `MAX_SLICES * SAMPLED_ROWS_PER_SLICE` rows
    of a few integers each. It only affects how work is partitioned; results never depend on it.
    """

    key_hash: str
    shares: dict[int, int]
    cuts: list[Position]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        position: Sequence[str] = (),
        count: int | None = None,
    ) -> HotKeys:
        """Sample `df` for hot keys. `cuts` split their rows into equal-sized ranges by the integers in `position`."""
        spark = df.sparkSession
        key_hash = f"xxhash64({', '.join(keys) or 0})"
        count = df.count() if count is None else count
        if count <= int(
            spark.conf.get(SPLIT_FROM_SETTING, str(DEFAULT_SPLIT_FROM_ROWS))
        ):
            return cls(key_hash, {}, [])
        fraction = min(1.0, _slice_count(spark) * SAMPLED_ROWS_PER_SLICE / count)
        sample = df.selectExpr(key_hash, *position).sample(fraction, seed=0).collect()
        slices_by_hash = {
            hash_value: math.ceil(sample_count / SAMPLED_ROWS_PER_SLICE)
            for hash_value, sample_count in Counter(row[0] for row in sample).items()
            if sample_count > SAMPLED_ROWS_PER_SLICE
        }
        positions = sorted(
            (row[1:] for row in sample if row[0] in slices_by_hash), key=_nulls_first
        )
        bounds = list(
            dict.fromkeys(positions[SAMPLED_ROWS_PER_SLICE::SAMPLED_ROWS_PER_SLICE])
        )
        return cls(key_hash, slices_by_hash, bounds)

    def is_hot(self) -> str:
        hashes_sql = ", ".join(f"{hash_value}L" for hash_value in self.shares)
        return f"{self.key_hash} IN ({hashes_sql})" if hashes_sql else "false"

    def fan_out(self) -> str:
        """Build SQL for the number of tasks to spread a row's key across."""
        map_entries = ", ".join(
            f"{hash_value}L, {num_slices}"
            for hash_value, num_slices in self.shares.items()
        )
        return (
            f"IF({self.is_hot()}, map({map_entries})[{self.key_hash}], 1)"
            if map_entries
            else "1"
        )


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and byte size, so broadcast decisions use measured data."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> SizedDataFrame:
        row_size = " + ".join(map(_field_size, df.schema))
        materialized, metrics = materialize_with_metrics(
            df, count="count(*)", size=f"sum({row_size})"
        )
        return cls(materialized, metrics["count"], metrics["size"] or 0)

    def fits_broadcast(self) -> bool:
        return self.size <= _broadcast_limit(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a size-based broadcast or sort-merge hint, overriding optimizer estimates."""
        return self.rows.hint("broadcast" if self.fits_broadcast() else "merge")

    def renamed(self, *columns: str) -> SizedDataFrame:
        return SizedDataFrame(self.rows.toDF(*columns), self.count, self.size)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` table with few rows per key.

    A lookup table within `spark.sql.autoBroadcastJoinThreshold` is broadcast. Otherwise the hot keys
    of `df` are salted, and the lookup rows for just those keys are replicated once per salt value.
    `how` is one of `inner`, `left`, `left_semi` and `left_anti`. If `df` is expensive to compute,
    pass its materialized source as `keys_from` to sample the hot keys from that instead.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedDataFrame) else SizedDataFrame.of(lookup)
    )
    if sized_lookup.fits_broadcast():
        return df.join(sized_lookup.for_join(), list(on), how)
    num_salts = HotKeys.find(df if keys_from is None else keys_from, on).fan_out()
    # Salting by input partition ID also spreads exact duplicates, and is stable across task retries.
    salted = df.selectExpr("*", f"pmod(spark_partition_id(), {num_salts}) AS _salt")
    replicated = sized_lookup.for_join().selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def split_by_key(
    df: DataFrame, batch: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with and without a matching key in `batch`. A small batch avoids shuffling `df`."""
    flagged = lookup_join(
        df, batch.selectExpr(key, "true AS _loaded").distinct(), [key]
    )
    return flagged.where("_loaded").select(*df.columns), flagged.where(
        "_loaded IS NULL"
    ).select(*df.columns)


def tasks_for(spark: SparkSession, size_bytes: int) -> int:
    """Return the task count for `size_bytes` at the session's advisory partition size, at least one per core."""
    setting = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    bytes_per_task = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)
    )
    return max(
        math.ceil(size_bytes / bytes_per_task), spark.sparkContext.defaultParallelism
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the last row for each key, ordered by the SQL expressions in `order_by` with nulls first.

    Unlike a ranking window, this uses partial aggregation before the shuffle. Extra `aggregates` over
    the key's rows are added as columns, replacing any existing column with the same name.
    """
    return _extreme_per_key("max_by", df, keys, order_by, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the first row for each key; see `last_per_key`."""
    return _extreme_per_key("min_by", df, keys, order_by, aggregates)


def _extreme_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[str],
) -> DataFrame:
    value_columns = [quote(name) for name in df.columns if name not in keys]
    row_expr = f"{agg_func}(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS _row"
    aggregated = df.groupBy(*keys).agg(*map(F.expr, [row_expr, *aggregates]))
    top_level_columns = [name for name in aggregated.columns if name != "_row"]
    return aggregated.selectExpr(
        *(
            quote(name) if name in top_level_columns else f"_row.{quote(name)}"
            for name in df.columns
        ),
        *(quote(name) for name in top_level_columns if name not in df.columns),
    )


def _nulls_first(position: Position) -> list[tuple[bool, int]]:
    return [(part is not None, part or 0) for part in position]


def _slice_count(spark: SparkSession) -> int:
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    num_tasks = max(
        int(partitions) if partitions.isdigit() else 0,
        spark.sparkContext.defaultParallelism,
    )
    return min(MAX_SLICES, SLICES_PER_TASK * num_tasks)


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgt".index(unit or " ")


def _field_size(field: StructField) -> str:
    name = quote(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"16L + 4L * coalesce(octet_length(CAST({name} AS STRING)), 0)"
