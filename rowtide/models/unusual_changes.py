"""Detect anomalies in each customer's daily changes, using the history as a baseline.

Three signals are scored against learned baselines rather than fixed limits:

- `volume`: how far the day's change count exceeds the same customer's other days, so that a
  consistently active account is not flagged;
- `edit`: the rarity of the combination of fields changed by an update;
- `balance`: the size of the day's largest balance change.

Each signal is standardized using its median and 95th percentile over all days, which are robust
to a small number of outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.changes import (
    CUSTOMER_FIELDS,
    NARROW_TIMED_ORDER,
    get_changes_with_commit_date,
    project_image_fields,
)
from rowtide.operators.sequences import Sequences, last_before
from rowtide.operators.skew import lookup_join
from rowtide.storage.scratch import materialize_with_metrics

ANOMALY_THRESHOLD = 4.0

_SIGNALS = ("volume", "edit", "balance")
# In a normal distribution the 95th percentile lies this many standard deviations above the median.
_Z_SCORE_P95 = 1.645
# Lower bound on the spread of the log-scale signals; avoids amplifying noise when variance is near zero.
_MIN_SPREAD = 0.25


def score_customer_days(bronze: DataFrame) -> DataFrame:
    """Return supporting metrics, three signal scores and their maximum per id and day with live changes."""
    daily_signals, percentiles = materialize_with_metrics(
        _compute_daily_signals(_diff_consecutive_images(bronze)),
        **{
            name: f"percentile_approx({name}, array(0.5, 0.95), 1000)"
            for name in _SIGNALS
        },
    )
    scored = daily_signals.selectExpr(
        "id",
        "day AS change_day",
        "change_count",
        "rarest_edit",
        "largest_jump_cents",
        *(
            f"{_robust_z_score(name, percentiles[name])} AS {name}_score"
            for name in _SIGNALS
        ),
    )
    max_score = f"greatest({', '.join(f'{name}_score' for name in _SIGNALS)})"
    return scored.selectExpr(
        "*",
        f"{max_score} AS score",
        f"""CASE WHEN {max_score} < {ANOMALY_THRESHOLD} THEN NULL WHEN {max_score} = volume_score THEN 'runaway_writer'
            WHEN {max_score} = edit_score THEN 'odd_edit' ELSE 'balance_jump' END AS finding""",
    )


def _diff_consecutive_images(bronze: DataFrame) -> DataFrame:
    """Compare each live change with the row's previous after image, since before images are often missing."""
    images = project_image_fields(
        get_changes_with_commit_date(bronze), **CUSTOMER_FIELDS
    )
    with_previous = Sequences.of(images, ["id"], NARROW_TIMED_ORDER).scan(
        previous=last_before(f"struct(op, {', '.join(CUSTOMER_FIELDS)})")
    )
    changed_fields = ", ".join(
        f"IF({name} <=> previous.{name}, NULL, '{name}')" for name in CUSTOMER_FIELDS
    )
    is_edit = "op = 'u' AND previous.op <> 'd'"
    return with_previous.rows.where("op <> 'r'").selectExpr(
        "id",
        "day",
        f"IF({is_edit}, concat_ws(',', {changed_fields}), NULL) AS fields",
        f"IF({is_edit}, abs(DOUBLE(balance_cents) - previous.balance_cents), NULL) AS jump",
    )


def _compute_daily_signals(edits: DataFrame) -> DataFrame:
    edit_stats, metrics = materialize_with_metrics(
        edits.groupBy("id", "day", "fields").agg(
            F.expr("count(*) AS changes"), F.expr("max(jump) AS jump")
        ),
        edits="count(fields)",
    )
    # Count customer-days rather than changes, so one high-volume writer cannot make its edit look common.
    rarity = edit_stats.where("fields IS NOT NULL").groupBy("fields")
    rarity = rarity.agg(F.expr(f"log({metrics['edits']}L / count(*)) AS surprise"))
    daily_stats = lookup_join(edit_stats, rarity, ["fields"]).groupBy("id", "day")
    daily_stats = daily_stats.agg(
        F.expr("sum(changes) AS change_count"),
        F.expr("max(struct(surprise, fields)).fields AS rarest_edit"),
        F.expr("max(jump) AS largest_jump_cents"),
        F.expr("max(surprise) AS edit"),
    )
    # Average the customer's other days, plus a one-change pseudo-observation in case there are none.
    customer_window = "OVER (PARTITION BY id)"
    baseline = f"(sum(log(change_count)) {customer_window} - log(change_count)) / count(*) {customer_window}"
    return daily_stats.selectExpr(
        "*",
        f"log(change_count) - {baseline} AS volume",
        "log(nullif(largest_jump_cents, 0)) AS balance",
    )


def _robust_z_score(signal: str, percentiles: list[float] | None) -> str:
    median, p95 = percentiles or (0.0, 0.0)
    spread = max((p95 - median) / _Z_SCORE_P95, _MIN_SPREAD)
    return f"greatest(({signal} - {median!r}D) / {spread!r}D, 0D)"
