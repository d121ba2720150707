"""Streaming health checks: record a verdict per probe and raise alerts for sustained failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.health import PROBE_ORDER, health_check, probe_outcomes
from rowtide.operators.outages import alert_changes
from rowtide.operators.skew import SizedDataFrame, last_per_key, lookup_join
from rowtide.storage.folders import BatchFolder, range_bucket
from rowtide.storage.scratch import materialize_with_metrics
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.exactly_once import append_unseen
from rowtide.streaming.runner import Checkpoint, StreamJob, start_applying

# Lookback window for finding a connector's previous probe before falling back to a full history scan.
EXPECTED_PROBE_GAP = timedelta(days=1)

PROBES_PER_BUCKET = 2**22


class HealthVerdicts:
    """A table with one verdict per probe, deduplicated regardless of how late duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchFolder(spark, folder, "bucket")

    def start(self, probes: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        return start_applying(probes, self._apply, [self._table], checkpoint)

    def read(self) -> DataFrame:
        return self._table.read().drop("bucket")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        verdicts = health_check(batch).selectExpr(
            "*", f"{range_bucket('probe_id', PROBES_PER_BUCKET)} AS bucket"
        )
        append_unseen(self._table, verdicts, batch_id, identity="probe_id")


class HealthAlerts:
    """An alerts table that handles late and duplicate probes.

    For each connector in a batch, alerts are retracted and recomputed from its earliest new probe onward.
    The only earlier state needed is the last probe and the last alert. Each batch writes only its
    retractions and new alerts; a retraction is stored as a row with a null `alert`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._outcomes = VersionedTable(spark, f"{folder}/outcomes", sorted_by="ts")
        self._alerts = VersionedTable(
            spark, f"{folder}/alerts", fold=_get_latest_alerts
        )

    def start(self, probes: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        tables = [self._outcomes, self._alerts]
        return start_applying(probe_outcomes(probes), self._apply, tables, checkpoint)

    def read(self) -> DataFrame:
        return self._alerts.read().where("alert IS NOT NULL").drop("batch_id")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._outcomes.has_batch(batch_id):
            return
        incoming, metrics = materialize_with_metrics(
            batch.distinct(), first_us="coalesce(min(unix_micros(ts)), 0)"
        )
        if not self._alerts.has_batch(batch_id):
            corrections = self._corrections(incoming, metrics["first_us"]).selectExpr(
                "*", f"{batch_id}L AS batch_id"
            )
            self._alerts.append(_get_latest_alerts(corrections), batch_id=batch_id)
        self._outcomes.append(incoming, batch_id=batch_id)

    def _corrections(self, incoming: DataFrame, min_ts_us: int) -> DataFrame:
        null_alerted_expr = "BOOLEAN(NULL) AS alerted"
        if not self._alerts.exists():
            return alert_changes(incoming.selectExpr("*", null_alerted_expr))
        replay_starts = SizedDataFrame.of(
            incoming.groupBy("connector").agg(F.expr("min(ts) AS replay_from"))
        )
        history = lookup_join(
            self._outcomes.read(), replay_starts, ["connector"], "inner"
        )
        recent = history.where(
            f"ts >= timestamp_micros({min_ts_us - EXPECTED_PROBE_GAP // timedelta(microseconds=1)}L)"
        )
        existing_alerts = lookup_join(
            self.read(), replay_starts, ["connector"], "inner"
        )
        retained_alerts = existing_alerts.where("ts < replay_from")
        retractions = existing_alerts.where("ts >= replay_from").drop(
            "alert", "replay_from"
        )

        last_alert = last_per_key(retained_alerts, ["connector"], PROBE_ORDER).select(
            "connector", "alert"
        )
        last_recent_probe = SizedDataFrame.of(_get_latest_before_replay(recent))
        last_probe = (
            last_recent_probe.rows
            if last_recent_probe.count == replay_starts.count
            else _get_latest_before_replay(history)
        )
        initial_state = last_probe.join(last_alert, "connector", "left").selectExpr(
            *incoming.columns, "alert <=> 'raised' AS alerted"
        )
        replayed = (
            recent.where("ts >= replay_from")
            .select(*incoming.columns)
            .union(incoming)
            .distinct()
        )
        return alert_changes(
            initial_state.union(replayed.selectExpr("*", null_alerted_expr))
        ).unionByName(retractions, True)


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    return last_per_key(alerts, ["connector", *PROBE_ORDER], ["batch_id", "alert"])


def _get_latest_before_replay(outcomes: DataFrame) -> DataFrame:
    return last_per_key(outcomes.where("ts < replay_from"), ["connector"], PROBE_ORDER)
