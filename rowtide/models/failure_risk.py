"""Predict from probe history which healthy connectors are about to fail."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import timestamp_literal
from rowtide.operators.health import probe_outcomes
from rowtide.operators.sequences import Sequences, first_after, last_before, sum_before

HORIZON = timedelta(hours=6)
REGULARIZATION = 0.01

# Response latency rises before a crash, and some connectors have a higher baseline failure rate.
FEATURES = {
    "slowness": "slowness",
    "slowness_before": "coalesce(slowness_before, slowness)",
    "failure_odds": "log((earlier_failures + 1) / (earlier_probes - earlier_failures + 4))",
}


class EvaluationMetrics(NamedTuple):
    probes: int
    failing_soon: int
    area_under_roc: float | None
    brier_score: float | None


def build_probe_examples(probes: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Return one example per healthy probe, with point-in-time features and the label `fails_soon`."""
    outcomes = probe_outcomes(probes, "elapsed_ms").distinct()
    outcomes = outcomes.selectExpr(
        "*", "log1p(greatest(coalesce(elapsed_ms, 0), 0)) AS slowness"
    )
    # On timestamp ties, failed probes sort first so they do not count as future failures.
    history = Sequences.of(outcomes, ["connector"], ["ts", "healthy", "probe_id"]).scan(
        next_failure=first_after("IF(healthy, NULL, ts)"),
        slowness_before=last_before(
            "IF(healthy AND elapsed_ms IS NOT NULL, slowness, NULL)"
        ),
        earlier_probes=sum_before("1"),
        earlier_failures=sum_before("IF(healthy, 0, 1)"),
    )
    time_to_failure_us = "unix_micros(next_failure) - unix_micros(ts)"
    return history.rows.where("healthy").selectExpr(
        "probe_id",
        "connector",
        "ts",
        f"coalesce({time_to_failure_us} <= {horizon // timedelta(microseconds=1)}L, false) AS fails_soon",
        *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
    )


def train(
    examples: DataFrame, cutoff: datetime, model_path: str, horizon: timedelta = HORIZON
) -> None:
    """Fit a logistic regression on the data available as of `cutoff`, and save it to a new directory.

    Probes within `horizon` of the cutoff are excluded, since their labels would leak future data.
    If the training set has only one class, the model predicts the smoothed positive rate.
    """
    train_df = examples.where(f"ts < {timestamp_literal(cutoff - horizon)}")
    total, positives = train_df.selectExpr("count(*)", "count_if(fails_soon)").first()
    if 0 < positives < total:
        regression = LogisticRegression(regParam=REGULARIZATION, tol=1e-4)
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            regression,
        ]
    else:
        base_rate = (positives + 1) / (total + 2)
        stages = [
            SQLTransformer(statement=f"SELECT *, {base_rate}D AS risk FROM __THIS__")
        ]
    Pipeline(stages=stages).fit(
        train_df.selectExpr("*", "DOUBLE(fails_soon) AS label")
    ).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each example's `risk`, from 0 to 1, using the saved model."""
    predictions = PipelineModel.load(model_path).transform(examples)
    if "risk" not in predictions.columns:
        predictions = predictions.withColumn(
            "risk", vector_to_array(F.col("probability"))[1]
        )
    return predictions.select("probe_id", "connector", "fails_soon", "risk")


def evaluate_predictions(predictions: DataFrame) -> EvaluationMetrics:
    """Compute ROC AUC and the Brier score for the predicted risks. Undefined metrics are None."""
    labelled = predictions.selectExpr("DOUBLE(fails_soon) AS label", "risk")
    totals = labelled.selectExpr(
        "count(*)", "count_if(label = 1)", "avg(pow(risk - label, 2))"
    )
    probes, positives, brier = totals.first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return EvaluationMetrics(
        probes,
        positives,
        evaluator.evaluate(labelled) if 0 < positives < probes else None,
        brier,
    )
