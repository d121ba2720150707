"""Consumer group offsets, lag and transaction-consistent read positions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import integer
from rowtide.operators.events import LSN, accepted_events
from rowtide.operators.sequences import Sequences, first_after, max_before, sum_before
from rowtide.operators.skew import (
    HotKeys,
    SizedDataFrame,
    last_per_key,
    lookup_join,
    tasks_for,
)
from rowtide.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from rowtide.storage.scratch import materialize, materialize_with_metrics

# Broker retention is 168 hours; records within a day of expiry are considered at risk.
AT_RISK_AGE = timedelta(hours=144)

# Approximate sort memory for one group's copy of an event: two names, four values and a pointer.
_COPY_BYTES = 128

# Number of LSN ranges in the coarse search for consistent cuts. Affects performance, never the result.
_NUM_RANGES = 64


def group_positions(commits: DataFrame) -> DataFrame:
    """Return each group's `next_offset` per partition from its latest commit, even if it rewinds."""
    latest = last_per_key(
        commits, ["group_name", *PARTITION_COLUMNS], ["committed_at", "next_offset"]
    )
    return latest.select("group_name", *PARTITION_COLUMNS, "next_offset")


def skip_consumed(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return records at or after one group's committed offsets. Partitions with no commit are kept in full."""
    start_offsets = SizedDataFrame.of(
        positions.select(*PARTITION_COLUMNS, "next_offset")
    ).for_join()
    return (
        records.join(start_offsets, PARTITION_COLUMNS, "left")
        .where("next_offset IS NULL OR log_offset >= next_offset")
        .select(*records.columns)
    )


def group_lag(
    commits: DataFrame, records: DataFrame, at_risk_age: timedelta = AT_RISK_AGE
) -> DataFrame:
    """Count unread records per group and partition, and how many of them are close to expiry.

    To avoid joining records to every group, each partition is split into ranges at the committed
    offsets. Each range is counted once, and each group sums the ranges from its offset onward.
    """
    positions = materialize(group_positions(commits))
    boundaries = positions.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("collect_set(next_offset) AS cuts")
    )
    latest_us = records.selectExpr("max(unix_micros(record_ts))").first()[0] or 0
    at_risk_cutoff_us = latest_us - at_risk_age // timedelta(microseconds=1)
    offset_ranges = materialize(
        lookup_join(
            records.select(*PARTITION_COLUMNS, "log_offset", "record_ts"),
            boundaries,
            PARTITION_COLUMNS,
        )
        .groupBy(
            *PARTITION_COLUMNS,
            F.expr("array_max(filter(cuts, cut -> cut <= log_offset)) AS start"),
        )
        .agg(
            F.expr("count(*) AS records"),
            F.expr("max(log_offset) + 1 AS end_offset"),
            F.expr("min(record_ts) AS oldest_ts"),
            F.expr(
                f"count_if(unix_micros(record_ts) < {at_risk_cutoff_us}L) AS at_risk"
            ),
        )
    )
    subscribed_ranges = (
        positions.select("group_name", "topic").distinct().join(offset_ranges, "topic")
    )
    is_unread = "start >= next_offset OR next_offset IS NULL"
    return (
        subscribed_ranges.join(positions, ["group_name", *PARTITION_COLUMNS], "full")
        .groupBy("group_name", *PARTITION_COLUMNS, "next_offset")
        .agg(
            F.expr("max(end_offset) AS end_offset"),
            F.expr(f"sum(IF({is_unread}, records, 0)) AS unread_records"),
            F.expr(f"min(IF({is_unread}, oldest_ts, NULL)) AS oldest_unread_ts"),
            F.expr(f"sum(IF({is_unread}, at_risk, 0)) AS at_risk_records"),
        )
    )


def consistent_cuts(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Find each group's `safe_lsn`: the latest transaction boundary up to which it has read all changes.

    Also counts changes up to that LSN, changes read beyond it, unread changes and partially read
    transactions. A coarse pass first finds a cut between LSN ranges. Any later cut must lie between
    that one and the first transaction with an unread change, so only those transactions are scanned
    individually.
    """
    positions = group_positions(commits).groupBy("group_name", "topic")
    subscriptions = SizedDataFrame.of(
        positions.agg(
            F.expr(
                "map_from_entries(collect_list(struct(partition_no, next_offset))) AS positions"
            )
        )
    )
    transactions, metrics = materialize_with_metrics(
        _group_transactions(records, subscriptions), count="count(*)"
    )
    coarse_cuts = SizedDataFrame.of(
        _latest_safe_cuts(
            _bucket_transactions(transactions, metrics["count"]),
            ["first_lsn"],
            "min(stop_lsn) AS stop_lsn",
            "sum(read) AS read_changes",
            "sum(unread) AS unread_changes",
            "sum(torn) AS torn_transactions",
        )
    )
    candidates = lookup_join(transactions, coarse_cuts, ["group_name"], "inner").where(
        "coalesce(first_lsn > safe_lsn, true) AND first_lsn <= stop_lsn"
    )
    refined_cuts = _latest_safe_cuts(
        candidates.select(*transactions.columns), ["first_lsn", "tx_id"]
    )
    cuts = (
        coarse_cuts.rows.unionByName(refined_cuts, allowMissingColumns=True)
        .groupBy("group_name")
        .agg(
            F.expr("max(safe_lsn) AS safe_lsn"),
            F.expr("sum(safe_changes) AS safe_changes"),
            F.expr("sum(read_changes) - sum(safe_changes) AS held_changes"),
            F.expr("sum(unread_changes) AS unread_changes"),
            F.expr("sum(torn_transactions) AS torn_transactions"),
        )
    )
    groups = subscriptions.rows.select("group_name").distinct()
    return groups.join(cuts, "group_name", "left").fillna(0, cuts.columns[2:])


def _bucket_transactions(transactions: DataFrame, row_count: int) -> DataFrame:
    """Merge a group's transactions that start in the same LSN range. This may hide cuts but never adds any."""
    # Use sampled bounds so that an outlier LSN does not force all other rows into one bucket.
    bounds = [
        lsn for (lsn,) in HotKeys.find(transactions, [], ["first_lsn"], row_count).cuts
    ] or [0]
    bucket = F.width_bucket(
        "first_lsn", F.lit(bounds[0]), F.lit(bounds[-1]), _NUM_RANGES
    )
    return transactions.groupBy("group_name", bucket.alias("stretch")).agg(
        F.expr("min(first_lsn) AS first_lsn"),
        F.expr("max(last_lsn) AS last_lsn"),
        F.expr("min(IF(unread > 0, first_lsn, NULL)) AS stop_lsn"),
        F.expr("sum(read) AS read"),
        F.expr("sum(unread) AS unread"),
        F.expr("count_if(read > 0 AND unread > 0) AS torn"),
    )


def _latest_safe_cuts(
    transactions: DataFrame, order_by: list[str], *extra_aggs: str
) -> DataFrame:
    """Compute `safe_lsn`, `safe_changes` and any `extra_aggs` per group.

    Transactions are scanned in order of first LSN. A cut after a transaction is safe if it and all
    earlier transactions are fully read and end before the next one starts.
    """
    scanned = Sequences.of(transactions, ["group_name"], order_by).scan(
        reached=max_before("last_lsn"),
        read_before=sum_before("read"),
        unread_before=sum_before("unread"),
        next_lsn=first_after("first_lsn"),
    )
    running_max_lsn = "greatest(reached, last_lsn)"
    is_safe_cut = (
        f"unread_before + unread = 0 AND coalesce({running_max_lsn} < next_lsn, true)"
    )
    return scanned.rows.groupBy("group_name").agg(
        F.expr(f"max(IF({is_safe_cut}, {running_max_lsn}, NULL)) AS safe_lsn"),
        F.expr(f"max(IF({is_safe_cut}, read_before + read, 0)) AS safe_changes"),
        *map(F.expr, extra_aggs),
    )


def _group_transactions(records: DataFrame, subscriptions: SizedDataFrame) -> DataFrame:
    """Compute `first_lsn`, `last_lsn` and the `read` and `unread` change counts per group and transaction.

    Events are shuffled once, by transaction, before being fanned out to the groups subscribed to their
    topic. If a transaction is too large for one task, or `subscriptions` is too large to broadcast,
    the shuffle happens after the fan-out instead.
    """
    if not subscriptions.fits_broadcast():
        return _aggregate_across_partitions(
            _fan_out_to_groups(
                _transaction_events(records), subscriptions, keys_from=records
            )
        )
    subscriber_counts = subscriptions.rows.groupBy("topic").agg(
        F.expr("count(*) AS followers")
    )
    events, metrics = materialize_with_metrics(
        _transaction_events(
            lookup_join(records, subscriber_counts, ["topic"], "inner"), "followers"
        ),
        count="count(*)",
        copies="coalesce(sum(followers), 0)",
    )
    is_hot_key = F.expr(
        HotKeys.find(events, ["tx_id"], count=metrics["count"]).is_hot()
    )
    num_partitions = tasks_for(records.sparkSession, metrics["copies"] * _COPY_BYTES)
    regular_events = _fan_out_to_groups(
        events.where(~is_hot_key).repartition(num_partitions, "tx_id"), subscriptions
    )
    skewed_events = _fan_out_to_groups(events.where(is_hot_key), subscriptions)
    return _aggregate_within_partitions(regular_events).unionByName(
        _aggregate_across_partitions(skewed_events)
    )


def _transaction_events(records: DataFrame, *extra_columns: str) -> DataFrame:
    events = accepted_events(records, lsn=LSN, tx_id=integer("source.txId")).dropna(
        subset=["lsn", "tx_id"]
    )
    return events.select(*POSITION_COLUMNS, "id", "lsn", "tx_id", *extra_columns)


def _fan_out_to_groups(
    events: DataFrame, subscriptions: SizedDataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    return lookup_join(events, subscriptions, ["topic"], "inner", keys_from).selectExpr(
        "group_name",
        "tx_id",
        "topic",
        "id",
        "lsn",
        "(log_offset < positions[partition_no]) <=> true AS is_read",
    )


def _aggregate_across_partitions(group_events: DataFrame) -> DataFrame:
    """Aggregate transactions of any size using two shuffles, each with map-side partial aggregation."""
    changes = group_events.groupBy("group_name", "tx_id", "topic", "id", "lsn").agg(
        F.expr("bool_or(is_read) AS is_read")
    )
    return changes.groupBy("group_name", "tx_id").agg(
        F.expr("min(lsn) AS first_lsn"),
        F.expr("max(lsn) AS last_lsn"),
        F.expr("count_if(is_read) AS read"),
        F.expr("count_if(NOT is_read) AS unread"),
    )


def _aggregate_within_partitions(group_events: DataFrame) -> DataFrame:
    """Aggregate transactions already partitioned by `tx_id`, using one sort instead of four hash tables."""
    dedup_window = (
        "OVER (PARTITION BY tx_id, group_name, lsn, id, topic ORDER BY is_read DESC)"
    )
    changes = group_events.selectExpr(
        "*", f"row_number() {dedup_window} AS record_no"
    ).where("record_no = 1")
    window_spec = "PARTITION BY tx_id, group_name ORDER BY lsn"
    transaction_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    with_totals = changes.selectExpr(
        "group_name",
        "tx_id",
        "lsn AS first_lsn",
        f"max(lsn) {transaction_window} AS last_lsn",
        f"count_if(is_read) {transaction_window} AS read",
        f"count_if(NOT is_read) {transaction_window} AS unread",
        f"row_number() OVER ({window_spec}) AS change_no",
    )
    return with_totals.where("change_no = 1").drop("change_no")
