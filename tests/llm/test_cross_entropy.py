import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rowtide.llm import cross_entropy, queries
from rowtide.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpus import documents, generate_text, records, read_sample_table


def brute_force_scores(rows, prior=1000.0):
    """Score `(doc_id, text, is_target)` rows token by token with in-memory target and background bigram models."""
    doc_tokens = [[*(text or "").encode().lower().split(), None] for _, text, _ in rows]
    doc_bigrams = [list(zip([None, *words], words)) for words in doc_tokens]
    vocab_size = len({word for words in doc_tokens for word in words})
    losses = defaultdict(lambda: ([], []))
    for model_index, train_mask in enumerate(
        [[bool(row[2]) for row in rows], [True] * len(rows)]
    ):
        bigram_counts = Counter(
            bigram
            for bigrams, in_train in zip(doc_bigrams, train_mask)
            if in_train
            for bigram in bigrams
        )
        word_counts = Counter(word for _, word in bigram_counts.elements())
        total_tokens = word_counts.total()
        for row, bigrams, in_train in zip(rows, doc_bigrams, train_mask):
            for context, word in bigrams:
                unigram_prob = (word_counts[word] - in_train + 1) / (
                    total_tokens - in_train + vocab_size
                )
                bigram_prob = (
                    bigram_counts[context, word] - in_train + prior * unigram_prob
                ) / (word_counts[context] - in_train + prior)
                losses[row[0]][model_index].append(-math.log2(bigram_prob))
    return {
        doc_id: pytest.approx(
            (
                len(target),
                mean(target),
                mean(background),
                mean(target) - mean(background),
            ),
            abs=1e-9,
        )
        for doc_id, (target, background) in losses.items()
    }


def collect_by_doc_id(scores_df):
    return {row["doc_id"]: tuple(row.values())[1:] for row in records(scores_df)}


def score_documents(spark, rows, **options):
    sources = {True: "target", False: "web", None: None}
    docs_df = documents(
        spark, [(doc_id, text, sources[is_target]) for doc_id, text, is_target in rows]
    )
    return collect_by_doc_id(
        cross_entropy_difference(docs_df, F.col("source") == "target", **options)
    )


def test_target_word_order_scores_lower(spark):
    rows = [
        (i, "the cat sat on a mat" if i < 20 else "mat a on sat cat the", i < 20)
        for i in range(100)
    ]
    scores = score_documents(
        spark, [*rows, (-1, "the cat sat", False), (-2, "sat cat the", False)], prior=5
    )
    assert scores[-1][-1] < 0 < scores[-2][-1]


def test_handles_edge_case_rows_and_hot_bigram_exceeding_shard_size(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "SHARD_TOKENS", 256)
    rows = [
        (i, f"very common {generate_text(i, 3)} Very Common", i % 3 == 0)
        for i in range(10, 900)
    ]
    rows += [
        (1, None, True),
        (2, "", None),
        (0, "zero", False),
        (None, "no id", True),
        (None, "nor É here", False),
    ]
    rows += [
        (3, "twice", True),
        (3, "twice", True),
        (4, generate_text(0, 30_000), False),
    ]
    assert score_documents(spark, rows) == brute_force_scores(rows)


def test_handles_empty_target_and_empty_corpus(spark):
    assert score_documents(spark, [(1, "a b c", False)])[1][1] == pytest.approx(
        math.log2(4)
    )
    assert score_documents(spark, []) == {}


def test_scores_match_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    target_ids = {
        label["doc_id"]
        for label in read_sample_table(data_dir, "labels")
        if label["quality"] == 1
    }
    rows = [
        (doc["doc_id"], doc["text"], doc["doc_id"] in target_ids)
        for doc in read_sample_table(data_dir, "documents")
    ]
    assert collect_by_doc_id(
        queries.target_likeness(spark, data_dir)
    ) == brute_force_scores(rows)
