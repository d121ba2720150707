"""State and history tables derived from change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import timestamp_literal, utc_datetime
from rowtide.jobs.merges import MergedTable, VersionedHistory
from rowtide.jobs.warehouse import SalesWarehouse
from rowtide.operators import corrections, history, identities, orders, state
from rowtide.operators.capture import TABLE_COLUMNS
from rowtide.plans import inputs
from rowtide.schemas import CUSTOMERS_TOPIC
from rowtide.sources.tables import load_table
from rowtide.storage.folders import replace_partitions
from rowtide.storage.parquet import write_parquet
from rowtide.storage.scratch import new_scratch_path


def customers_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed table of current customers from bronze.

    Uses the latest change in log order, regardless of arrival time. A missing or mistyped JSON field
    becomes null without affecting the other fields.
    """
    customers_df = state.current_customers(inputs.bronze(spark, data_dir))
    return write_parquet(customers_df, new_scratch_path(spark, "customers"))


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the customers table as of the start of 10 March 2025.

    The cutoff applies to commit time, not processing time. Returns the latest row image of each
    customer that existed at the cutoff.
    """
    return state.rows_as_of(inputs.bronze(spark, data_dir), utc_datetime(2025, 3, 10))


def customers_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer dimension that tracks status, segment and country.

    Supports point-in-time joins from fact tables. Each version records whether it was closed by a
    change or a delete.
    """
    versions_df = history.version_history(inputs.bronze(spark, data_dir))
    return write_parquet(versions_df, new_scratch_path(spark, "dimension"))


def customers_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day customer counts and total balances by status.

    Days without changes are included, so the result can be charted without gap filling.
    """
    return state.daily_status_totals(inputs.bronze(spark, data_dir))


def customers_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customers topic into a table seeded from the older export.

    The change with the highest LSN wins, and the merge is atomic for readers. `merge_action` indicates
    whether a row was kept, updated or inserted.
    """
    customers_table = MergedTable(spark, new_scratch_path(spark, "merged"))
    customers_table.load_export(load_table(spark, data_dir, "customers_old"))
    customers_table.merge(inputs.records(spark, data_dir, CUSTOMERS_TOPIC))
    return customers_table.read()


def customers_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the version history from bronze, then merge in the overlapping topic.

    Returns every row image with the LSN range in which it was current. A late-arriving event splits the
    range that contains it.
    """
    history_table = VersionedHistory(spark, new_scratch_path(spark, "history"))
    history_table.merge_bronze(inputs.bronze(spark, data_dir))
    history_table.merge_topic(inputs.records(spark, data_dir, CUSTOMERS_TOPIC))
    return history_table.read()


def net_changes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one net change per customer per day, partitioned by day.

    A daily warehouse load needs only the net effect. Customers created and deleted on the same day are
    omitted.
    """
    net_changes_df = state.net_changes_per_day(inputs.bronze(spark, data_dir))
    return replace_partitions(
        net_changes_df, new_scratch_path(spark, "deltas"), "change_day"
    )


def log_replay_with_truncates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all logged tables by replaying the WAL on top of the newer customers export.

    Applies deletes, primary key changes and truncates. Returns the final rows, each with the LSN of its
    last write.
    """
    exports = {inputs.CUSTOMERS_TABLE: load_table(spark, data_dir, "customers_new")}
    rebuilt_df = state.replay_log(load_table(spark, data_dir, "wal_changes"), exports)
    return write_parquet(rebuilt_df, new_scratch_path(spark, "rebuilt")).select(
        *TABLE_COLUMNS,
        "id",
        "full_name",
        "email",
        "status",
        "balance_cents",
        "last_lsn",
    )


def field_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields changed by each update, with their old and new values.

    Provides an audit trail for each row. Fields are discovered dynamically, so new source columns are
    included automatically.
    """
    return history.field_changes(inputs.bronze(spark, data_dir))


def unavailable_notes_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the `notes` values that the WAL omitted from updates.

    The WAL holds a placeholder for a large value that an update left unchanged. Returns each such change
    with the last known value, without filling across a delete.
    """
    return history.fill_unavailable(inputs.bronze(spark, data_dir), "notes")


def deleted_rows_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the last row image of each deleted customer.

    Delete events often contain only the key, in which case the latest preceding image is used. Returns
    one row per delete, with a flag for whether the id was reused.
    """
    return history.recover_deleted_rows(inputs.bronze(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer status transitions and compute the mean time spent in the previous status.

    Returns one row per pair of statuses. Deletion is treated as a status, so churn and reactivation are
    included.
    """
    return history.status_transitions(inputs.bronze(spark, data_dir))


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new order to its customer's state as of order creation.

    Joining to current state would attribute old orders to new segments. `found_in` indicates whether
    the match came from the log or the export.
    """
    export_df = load_table(spark, data_dir, "customers_old")
    return orders.orders_with_customer_as_of(inputs.records(spark, data_dir), export_df)


def order_lifecycle_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with each order's latest state and the time it first reached each status.

    The intervals between these timestamps give the payment and shipping lead times. A deleted order
    retains its last values.
    """
    facts_df = orders.order_lifecycles(inputs.records(spark, data_dir))
    return write_parquet(facts_df, new_scratch_path(spark, "order_facts"))


def warehouse_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse from the topics in two batches and return its daily sales mart.

    Each batch lands in bronze and is then loaded into typed customer and order tables. The mart is published
    only if the data quality checks pass. The first batch contains the records from before 19 March 2025.
    """
    warehouse = SalesWarehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        load_table(spark, data_dir, "customers_old"),
    )
    before_cutoff = f"record_ts < {timestamp_literal(utc_datetime(2025, 3, 19))}"
    for batch_id, condition in enumerate([before_cutoff, f"NOT ({before_cutoff})"]):
        warehouse.load(inputs.records(spark, data_dir).where(condition), batch_id)
    return warehouse.mart.read()


def normalized_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize bronze into a changelog in which every update and delete has its before image.

    Consumers can maintain sums without per-row state by retracting each before image and adding each
    after image. `complete` is false when an image cannot be fully reconstructed from history.
    """
    changelog_df = corrections.normalize_changes(inputs.bronze(spark, data_dir))
    return write_parquet(changelog_df, new_scratch_path(spark, "changelog"))


def customers_rollback_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimal set of changes that rolls customers back to the start of 10 March 2025.

    This reverts a bad release without reloading the table. Unchanged rows are omitted. Apply only the
    changes marked `restorable`; the other rows cannot be fully reconstructed from history.
    """
    return corrections.rollback_changes(
        inputs.bronze(spark, data_dir), utc_datetime(2025, 3, 10)
    )


def replica_repair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze events that resync a drifted replica with the older export.

    Once they are appended, reconciliation finds no drift, and later source changes still take precedence.
    """
    bronze_df = inputs.bronze(spark, data_dir)
    export_df = load_table(spark, data_dir, "customers_old")
    repairs_df = corrections.repair_events(
        bronze_df, export_df, inputs.CUSTOMERS_TABLE, inputs.OLD_EXPORT_TIME
    )
    return write_parquet(repairs_df, new_scratch_path(spark, "repairs"))


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each superseded customer id to its final id by following primary key changes.

    Use the result to remap references to old ids. Returns one row per key change, with the number of
    hops to the end of its chain.
    """
    return identities.key_change_lineage(inputs.bronze(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accounts by linking customer ids that have ever shared an email address.

    Links are transitive. An address used by more than 20 ids is treated as a placeholder and ignored.
    Returns each id with its group (connected component).
    """
    return identities.identity_groups(inputs.bronze(spark, data_dir))
