"""Skew-resistant window functions that spread each hot key across multiple tasks.

A standard window sorts all rows of a key in a single task. Here hot keys are range-partitioned into
chunks by the sort order. Each chunk is windowed independently, then combined with the other chunks'
aggregates through one summary row per chunk. Other keys stay in a single chunk and add no overhead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import HotKeys, SizedDataFrame, Position, lookup_join
from rowtide.storage.scratch import materialize_with_metrics

_WHOLE_KEY = -1

# Column types that support chunk boundaries, mapped to the SQL function that converts them to an integer.
_AS_INTEGER = {
    "bigint": "BIGINT",
    "int": "BIGINT",
    "boolean": "BIGINT",
    "timestamp": "unix_micros",
}


class Scan(NamedTuple):
    """A window aggregate of a SQL expression over the rows preceding or following the current row."""

    kind: str
    value: str
    backwards: bool = False


def last_before(value: str) -> Scan:
    """Build a scan for the previous non-null value. Wrap the value in a struct for plain `lag` semantics."""
    return Scan("nearest", value)


def first_after(value: str) -> Scan:
    """Build a scan for the next non-null value. Wrap the value in a struct for plain `lead` semantics."""
    return Scan("nearest", value, backwards=True)


def max_before(value: str) -> Scan:
    return Scan("max", value)


def sum_before(value: str) -> Scan:
    """Build a scan for the sum over preceding rows, or 0 if there are none."""
    return Scan("sum", value)


def sum_after(value: str) -> Scan:
    """Build a scan for the sum over following rows, or 0 if there are none."""
    return Scan("sum", value, backwards=True)


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Chained scans and filters share one shuffle."""

    _chunked: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _has_chunks: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        count: int | None = None,
    ) -> Sequences:
        """Order `df` within each key by `order_by`, nulls first. Null keys are treated like any other key.

        Chunk boundaries use the leading integer, boolean and timestamp columns of `order_by`. Rows
        that tie on all of those stay in the same chunk, so deduplicate beforehand. The input is read
        more than once and is therefore materialized. Pass its row `count` to skip that step if it is
        already materialized.
        """
        if count is None:
            df, metrics = materialize_with_metrics(df, count="count(*)")
            count = metrics["count"]
        dtypes = dict(df.dtypes)
        range_columns = takewhile(lambda name: dtypes[name] in _AS_INTEGER, order_by)
        position = [f"{_AS_INTEGER[dtypes[name]]}({name})" for name in range_columns]
        hot_keys = HotKeys.find(df, keys, position, count)
        chunk_expr = f"IF({hot_keys.is_hot()}, {_bucket_index(position, hot_keys.cuts)}, {_WHOLE_KEY})"
        chunked = df.selectExpr("*", f"{chunk_expr} AS _chunk")
        return cls(chunked, tuple(keys), tuple(order_by), bool(hot_keys.cuts))

    @property
    def rows(self) -> DataFrame:
        return self._chunked.drop("_chunk")

    def where(self, condition: str) -> Sequences:
        return replace(self, _chunked=self._chunked.where(condition))

    def scan(self, **scans: Scan) -> Sequences:
        """Add one column per scan."""
        chunk_keys = [*self._keys, "_chunk"]
        windowed = self._chunked.selectExpr(
            "*",
            *(
                f"{_running_aggregate(s, s.value, chunk_keys, self._order)} AS {name}"
                for name, s in scans.items()
            ),
        )
        if self._has_chunks:
            join_condition = " AND ".join(
                f"{name} <=> _carry_{name}" for name in chunk_keys
            )
            windowed = windowed.join(
                self._carries(scans), F.expr(join_condition), "left"
            )
        result_exprs = (
            f"{_combine_aggregates(scan, name, f'_carry_{name}' if self._has_chunks else 'NULL')} AS {name}"
            for name, scan in scans.items()
        )
        return replace(
            self, _chunked=windowed.selectExpr(*self._chunked.columns, *result_exprs)
        )

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """For each chunk of a hot key, compute every scan over the key's preceding or following chunks."""
        chunk_keys = [*self._keys, "_chunk"]
        chunk_totals = (
            self._chunked.where(f"_chunk <> {_WHOLE_KEY}")
            .groupBy(*chunk_keys)
            .agg(
                *(
                    F.expr(f"{_total_aggregate(s, self._order)} AS {name}")
                    for name, s in scans.items()
                )
            )
        )
        carries = chunk_totals.selectExpr(
            *(f"{name} AS _carry_{name}" for name in chunk_keys),
            *(
                f"{_running_aggregate(scan, name, self._keys, ['_chunk'])} AS _carry_{name}"
                for name, scan in scans.items()
            ),
        )
        return SizedDataFrame.of(carries).for_join()


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> NumberedRows:
    """Add a zero-based row `number` within each key, without shuffling or materializing the input.

    Rows are numbered in partition order, then by `order_by` within each partition, so range-partitioned
    input is numbered in a global order. Best suited to low-cardinality keys. Keys must not be null.

    A first pass counts the rows using only the key columns. The numbering is valid if the result has
    `total` rows and no null `number`; otherwise `df` produced different rows when it was recomputed.
    """
    tagged = df.selectExpr("*", "spark_partition_id() AS _block")
    counts, metrics = materialize_with_metrics(
        tagged.groupBy(*keys, "_block").count(), total="coalesce(sum(count), 0)"
    )
    keys_sql = ", ".join(keys)
    offsets = counts.selectExpr(
        *keys,
        "_block",
        "count AS _size",
        f"sum(count) OVER (PARTITION BY _block ORDER BY {keys_sql}) - count AS _first_row",
        f"sum(count) OVER (PARTITION BY {keys_sql} ORDER BY _block) - count AS _first_number",
    )
    # The lower 33 bits of monotonically_increasing_id() are the row index within the partition.
    index = f"monotonically_increasing_id() & {2**33 - 1}L AS _row"
    joined = lookup_join(
        tagged.sortWithinPartitions(*keys, *order_by).selectExpr("*", index),
        offsets,
        [*keys, "_block"],
    )
    row_number = "IF(_row - _first_row BETWEEN 0 AND _size - 1, _row - _first_row + _first_number, NULL)"
    return NumberedRows(
        joined.selectExpr(*df.columns, f"{row_number} AS number"), metrics["total"]
    )


def _bucket_index(position: Sequence[str], bounds: list[Position]) -> str:
    """Build SQL that counts the sorted `bounds` at or below `position` using binary search."""
    if not bounds:
        return "0"
    bounds_sql = _array(
        _array("NULL" if part is None else f"{part}L" for part in bound)
        for bound in bounds
    )
    steps = _array(str(1 << bit) for bit in reversed(range(len(bounds).bit_length())))
    return f"""aggregate({steps}, 0, (_reached, _step) ->
        IF(get({bounds_sql}, _reached + _step - 1) <= {_array(position)}, _reached + _step, _reached))"""


def _array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _running_aggregate(
    scan: Scan, value: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> str:
    agg_expr = (
        f"last({value}, true)" if scan.kind == "nearest" else f"{scan.kind}({value})"
    )
    ordering = ", ".join(
        f"{name} {'DESC' if scan.backwards else 'ASC'}" for name in order_by
    )
    partitioning = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"{agg_expr} OVER ({partitioning} ORDER BY {ordering} {frame})"


def _total_aggregate(scan: Scan, order_by: Sequence[str]) -> str:
    if scan.kind != "nearest":
        return f"{scan.kind}({scan.value})"
    sort_key = f"IF(({scan.value}) IS NULL, NULL, struct({', '.join(order_by)}))"
    return f"{'min_by' if scan.backwards else 'max_by'}({scan.value}, {sort_key})"


def _combine_aggregates(scan: Scan, chunk_agg: str, carry_agg: str) -> str:
    if scan.kind == "sum":
        return f"coalesce({chunk_agg}, 0) + coalesce({carry_agg}, 0)"
    return (
        f"{'greatest' if scan.kind == 'max' else 'coalesce'}({chunk_agg}, {carry_agg})"
    )
