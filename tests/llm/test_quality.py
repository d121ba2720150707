"""Tests for the quality classifier. All spam text is synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import queries
from rowtide.llm.attention import GatedAttention
from rowtide.llm.quality import encode_passages, fit_quality_model, score_quality
from tests.llm.corpus import (
    documents,
    passed_through,
    generate_text,
    records,
    read_sample_table,
)

SPAM_TEXT = " BUY!!! NOW $$$" * 16


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, label INT").selectExpr(
        "*", "'mine' AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with one spam passage per negative example, plus null and duplicate labels."""
    rows = [
        (
            i,
            generate_text(i, 50 + i)
            + ("" if i % 2 else SPAM_TEXT)
            + " "
            + generate_text(-i, 300),
        )
        for i in range(200)
    ]
    label_rows = [
        *((i, i % 2) for i in range(200)),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, [*rows, rows[0], (None, None)]), labels(spark, label_rows)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention.untrained(5, 4, rng)._replace(output=rng.normal(size=4))
    features = rng.normal(size=(9, 5))
    lengths = np.array([1, 5, 3])
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        scores = network.forward(features, lengths).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for weights, gradients in zip(
        network, network.gradients(features, lengths, targets)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_encoding_is_independent_of_batching():
    texts = [
        generate_text(1, 97),
        "",
        " \n ",
        "one",
        " É é\tx x ",
        generate_text(2, 48),
    ]
    batch_features, passage_counts = encode_passages(pa.array(texts))
    assert passage_counts.tolist() == [3, 1, 1, 1, 1, 1]
    assert np.array_equal(
        batch_features,
        np.vstack([encode_passages(pa.array([text]))[0] for text in texts]),
    )


def test_attention_detects_trailing_spam_passage(model):
    clean_text = generate_text(1000, 48 * 40)
    output = model.forward(
        *encode_passages(pa.array([clean_text, clean_text + SPAM_TEXT]))
    )
    assert (
        output.scores[0] > 0.9 and output.scores[1] < 0.3 and output.attention[-1] > 0.5
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, SPAM_TEXT),
        (3, SPAM_TEXT),
        (3, SPAM_TEXT),
        (4, generate_text(1, 300_000)),
    ]
    scored = records(
        score_quality(
            documents(spark, rows).selectExpr("*", "'stale' AS quality_score"), model
        )
    )
    scores = {row["doc_id"]: row["quality_score"] for row in scored}
    assert len(scored) == 6 and passed_through(scored)
    assert 0 <= scores[1] <= 1 and scores[3] < 0.1 and scores[4] > 0.9
    assert (scores[1], scores[None]) == pytest.approx((scores[2], scores[3]))


def test_handles_empty_training_and_scoring_data(spark):
    docs_df = documents(spark, [(1, generate_text(1, 200))])
    untrained_model = fit_quality_model(
        docs_df, labels(spark, [(1, 1)]), max_passages=2
    )
    assert score_quality(docs_df, untrained_model).first().quality_score == 0.5
    empty_df = documents(spark, [])
    assert (
        records(score_quality(empty_df, fit_quality_model(empty_df, labels(spark, []))))
        == []
    )


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    scored = {
        row["doc_id"]: row for row in records(queries.quality_scores(spark, sample_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scored.values())
    held_out = [
        label
        for label in read_sample_table(sample_dir, "labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        correct = [
            scored[label["doc_id"]]["predicted"] == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean(correct) >= 0.9
