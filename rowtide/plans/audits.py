"""Audits of the topics, the bronze table, and the state replayed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.models.unusual_changes import score_customer_days
from rowtide.operators import bronze_audits, orders, state, topic_audits
from rowtide.plans import inputs
from rowtide.sources.tables import load_table
from rowtide.storage.parquet import write_parquet
from rowtide.storage.scratch import new_scratch_path


def topic_record_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by outcome: tombstone, wrapped, flat or rejected.

    Returns one row per partition. This exposes flat events on a topic that is ingested as wrapped,
    which would silently be stored as nulls.
    """
    return topic_audits.count_record_outcomes(inputs.records(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition.

    A gap means that records were lost or compacted away. The adjacent records' timestamps bound it in time.
    """
    return topic_audits.offset_gaps(load_table(spark, data_dir, "topic_records"))


def tombstone_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletes with no following tombstone, and tombstones with no preceding delete.

    Without its tombstone a deleted key stays on a compacted topic forever, and an orphan tombstone
    indicates a lost delete.
    """
    return topic_audits.unpaired_deletes(inputs.records(spark, data_dir))


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with a wrong key or partition, which breaks ordering and compaction.

    A row's expected partition is the one that most of its events use. Returns one row per invalid event,
    with the first problem found.
    """
    return topic_audits.misplaced_events(inputs.records(spark, data_dir))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that arrived after a newer change to the same row.

    A consumer that applies events in arrival order would store stale data for these. `is_repeat`
    distinguishes harmless redeliveries from late-arriving events.
    """
    return topic_audits.out_of_order_events(inputs.records(spark, data_dir))


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost events from invalid operation sequences and mismatched before images.

    Returns each change that cannot follow its row's previous one, such as an update of a deleted row.
    """
    return bronze_audits.find_sequence_violations(inputs.bronze(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when source columns were added, were dropped or changed type.

    Capture emits no schema change events, so drift must be inferred from the row images. Returns one
    row per field name and JSON type.
    """
    return bronze_audits.profile_schema_drift(inputs.bronze(spark, data_dir))


def bronze_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality tests on bronze, write out the failing rows, and summarize failures per test.

    Ingest accepts any well-formed event, so unknown operations, missing LSNs and inconsistent timestamps
    are caught here.
    """
    bronze = load_table(spark, data_dir, "bronze_history")
    failures = write_parquet(
        bronze_audits.find_failing_rows(bronze), new_scratch_path(spark, "failures")
    )
    return bronze_audits.summarize_failures(failures, bronze.count())


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the state replayed from bronze against the older export.

    Drift comes from lost events and from edits that bypassed the log. Each mismatched id is reported as
    missing, extra or different, with the columns that differ.
    """
    export = load_table(spark, data_dir, "customers_old")
    return state.reconcile(
        inputs.bronze(spark, data_dir), export, inputs.OLD_EXPORT_TIME
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List existing orders whose customer is missing or was deleted.

    The source enforces referential integrity, but independently replicated topics do not.
    """
    export = load_table(spark, data_dir, "customers_old")
    return orders.orphan_orders(inputs.records(spark, data_dir), export)


def unusual_change_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer-day for excessive writes, unusual edits and extreme balance changes.

    The baseline is learned from the history itself. Returns the supporting metrics, a score per signal,
    and a `finding` for anomalous days.
    """
    return score_customer_days(inputs.bronze(spark, data_dir))
