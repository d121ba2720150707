"""Mix sources to weights that change over the course of training. Built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.frames import (
    pack_columns,
    get_shuffle_parallelism,
    unpack_columns,
    word_count,
)
from rowtide.operators.skew import SizedDataFrame
from rowtide.storage.scratch import materialize


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how often, and when in training, each document is seen.

    `schedule` has one row per `source`, with its `weights` at evenly spaced moments from the start
    of training to its end, and straight lines between them. The budget, `budget_share` of all sizes
    (words by default), is shared in proportion to the integrals of these schedules. A source gets
    at most `max_epochs` times its size, and the excess goes to the others by weight.

    Each source is read in a fixed random order, again and again until its target is met to within
    half a document. A reading falls on the moment at which the source's cumulative demand reaches
    the middle of that document. Adds `size`, `source_size`, `target` and `positions`: those moments
    as shares of the training run, none for a document that is left out.

    Null is a source like any other. Null and empty texts have size 0 and are never read, nor are sources
    without a schedule; null and negative weights count as 0. A long text is read whole or not at all.
    A repeated row, or one without an id, is another document, and no rows give no rows. Other columns
    pass through unless named like a result. The plan depends on `seed`, not on how the input is split.
    """
    # Slices are ranges of the random order, so that a large source is summed up by many tasks.
    slice_bits = (8 * get_shuffle_parallelism(docs.sparkSession)).bit_length()
    rows = pack_columns(
        docs,
        source=_source_join_key(),
        size=F.coalesce(word_count() if size is None else size, F.lit(0)).cast("long"),
        doc_id=F.col("doc_id"),
    )
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    rows = rows.withColumn("slice", F.shiftright("draw", 64 - slice_bits))

    slices = materialize(
        rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    )
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    sources = materialize(
        sources.join(_integrate_schedule(schedule), "source", "left").fillna(
            {"weight": 0.0}
        )
    )
    sources = sources.withColumn("target", _target(sources, budget_share, max_epochs))
    slices = slices.withColumn(
        "slice_start", _exclusive_running_sum("slice_size", ["source"], ["slice"])
    )
    slices = SizedDataFrame.of(
        slices.join(sources, "source").drop("slice_size", "weight")
    )

    start = F.col("slice_start") + _exclusive_running_sum(
        "size", ["source", "slice"], ["draw", "doc_id"]
    )
    rows = rows.join(slices.for_join(), ["source", "slice"]).withColumn(
        "middle", start + F.col("size") / 2
    )
    readings = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    demanded = F.filter(
        readings, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    return unpack_columns(
        rows,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        positions=F.transform(
            demanded, lambda offset: _invert_cumulative_demand(offset / F.col("target"))
        ),
    )


def training_order(plan: DataFrame) -> DataFrame:
    """One row per reading in a plan, with its `epoch` and `position`, range-sorted by position and then by id."""
    readings = pack_columns(plan, positions=F.col("positions")).select(
        "row", F.posexplode("positions")
    )
    readings = unpack_columns(readings, epoch=F.col("pos"), position=F.col("col")).drop(
        "positions"
    )
    return readings.orderBy("position", "doc_id", "epoch")


def cyclic_schedule(docs: DataFrame, shapes: Sequence[Sequence[float]]) -> DataFrame:
    """A schedule that deals `shapes` in turn to the sources of `docs`, in code point order, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*(F.lit([float(weight) for weight in shape]) for shape in shapes))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weights", choices[turn % len(shapes)])
    )


def _source_join_key() -> Column:
    """A join key that is never null, so that the join and the window share one shuffle."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _exclusive_running_sum(amount: str, keys: list[str], order: list[str]) -> Column:
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(so_far) - F.col(amount)


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Per source: its `weights`, the `areas` under them up to each moment, and their mean `weight`."""
    given = schedule.groupBy(_source_join_key().alias("source")).agg(
        F.expr(
            "max(transform(weights, weight -> greatest(CAST(weight AS DOUBLE), 0D))) AS weights"
        )
    )
    lines = given.where("size(weights) > 0").withColumn(
        "weights", F.expr("IF(size(weights) = 1, concat(weights, weights), weights)")
    )
    areas = """aggregate(sequence(1, size(weights) - 1), array(0D),
        (sums, at) -> array_append(sums, sums[at - 1] + (weights[at - 1] + weights[at]) / 2))"""
    return lines.withColumn("areas", F.expr(areas)).withColumn(
        "weight", F.expr("element_at(areas, -1) / (size(areas) - 1)")
    )


def _target(sources: DataFrame, budget_share: float, max_epochs: int) -> Column:
    """Raise the amount per unit of weight until the sources, each up to its limit, use the budget."""
    limit = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        full = F.col("weight") * level > limit
        left_over = F.sum("source_size") * float(budget_share) - F.sum(
            F.when(full, limit).otherwise(0)
        )
        raised = sources.agg(
            F.try_divide(left_over, F.sum(F.when(~full, F.col("weight"))))
        ).first()[0]
        if raised is None or raised <= level:
            return F.least(F.col("weight") * level, limit)
        level = raised


def _invert_cumulative_demand(demand_share: Column) -> Column:
    """Invert a source's cumulative demand, which is a parabola between two moments of its schedule."""
    areas, weights = F.col("areas"), F.col("weights")
    spans = F.size(areas) - 1
    area = demand_share * F.element_at(areas, -1)
    span = F.least(F.size(F.filter(areas, lambda reached: reached <= area)), spans) - 1
    rest = area - areas[span]
    first = weights[span]
    last = weights[span + 1]
    weight_then = F.sqrt(
        F.greatest(first * first + 2 * (last - first) * rest, F.lit(0.0))
    )
    return (
        span + F.coalesce(F.try_divide(2 * rest, first + weight_then), F.lit(0.0))
    ) / spans
