"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import re
from collections import Counter

import pytest

from rowtide.llm import decontamination, queries
from rowtide.llm.decontamination import (
    ContaminationRule,
    flag_contamination,
    with_template,
)
from tests.llm.corpus import (
    documents,
    passed_through,
    generate_text,
    records,
    has_no_python_udfs,
    read_sample_table,
)

QUESTION_TEMPLATE = "{0} walks {2} {4} to the market and {1} walks {3} {4} to the mill, so how much further than {5} does {6} go?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ada", 3, 5, "miles", "Tom", "Ada")
SHORT_QUESTION = "which gas do green plants absorb"
SERIES_QUESTION = "continue 1 1 2 3 5 8 13 21 34 55 89 144 233"


def benchmark(spark, texts):
    items_df = spark.createDataFrame(
        list(enumerate(texts)), "item_id BIGINT, text STRING"
    )
    return items_df.selectExpr("*", "'mine' AS words", "'mine' AS hash")


def test_template_has_typed_placeholders(spark):
    texts_df = spark.createDataFrame(
        [("Émile paid $1,200.50 for Two or twelve kilograms, USA-made, a mile off.",)],
        ["text"],
    )
    assert (
        " ".join(with_template(texts_df).first().template)
        == "@ paid ~ # for @ or # ~ usa made a mile off"
    )


@pytest.mark.parametrize("broadcast_windows", [1000, 0])
def test_distinguishes_contamination_from_similar_text(
    spark, as_if_large, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    variant = QUESTION_TEMPLATE.format(
        "Mia", "Lev", "seven", "12.5", "km", "Mia", "Lev"
    )
    cases = {
        ORIGINAL_QUESTION: (0, False),
        ORIGINAL_QUESTION.upper().replace(" ", " |\n"): (0, False),
        variant: (0, True),
        f"{variant} {ORIGINAL_QUESTION}": (0, True),
        " ".join(ORIGINAL_QUESTION.split()[:14]): (0, False),
        " ".join(ORIGINAL_QUESTION.split()[:12]): (None, None),
        QUESTION_TEMPLATE.format("Mia", "Lev", 7, 9, "km", "Kim", "Raj"): (None, None),
        SHORT_QUESTION: (1, False),
        SERIES_QUESTION: (2, False),
        "continue 2 2 4 6 7 9 10 11 12 14 15 16 17": (None, None),
        "too short": (None, None),
    }
    docs_df = documents(
        spark,
        [
            (i, f"{generate_text(i, 30)} {text} {generate_text(-i, 30)}")
            for i, text in enumerate(cases)
        ],
    )
    flagged_df = flag_contamination(
        docs_df,
        benchmark(
            spark, [ORIGINAL_QUESTION, SHORT_QUESTION, SERIES_QUESTION, "too short"]
        ),
    )
    rows = sorted(records(flagged_df), key=lambda row: row["doc_id"])
    assert {
        text: (row["item_id"], row["reparameterised"]) for text, row in zip(cases, rows)
    } == cases
    assert all(
        row["contaminated"] == (row["item_id"] is not None) for row in rows
    ) and has_no_python_udfs(flagged_df)


@pytest.mark.parametrize("broadcast_windows", [10_000, 0])
def test_numeric_tables_match_only_items_with_same_values(
    spark, checkpointed, monkeypatch, broadcast_windows
):
    def format_range(start, count):
        return " ".join(map(str, range(start, start + count)))

    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    items_df = benchmark(
        spark, [format_range(100 * item_id, 20) for item_id in range(30)]
    )
    docs_df = documents(
        spark,
        [
            (1, format_range(50_000, 3000)),
            (2, f"{format_range(60_000, 3000)} {format_range(700, 20)}"),
        ],
    )
    assert {
        row["doc_id"]: row["item_id"]
        for row in records(flag_contamination(docs_df, items_df))
    } == {1: None, 2: 7}
    (matches_df,) = (df for df in checkpointed if {"key", "words"} <= set(df.columns))
    assert matches_df.count() == 20 - ContaminationRule().window + 1


@pytest.mark.parametrize("broadcast_windows", [1000, 0])
def test_detects_number_heavy_questions_with_changed_values(
    spark, as_if_large, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    format_train = (
        "A train travels {} km in {} hours. How far does it go in {} hours?".format
    )
    format_money = (
        "{} has {} dollars, {} has {} dollars, {} has {} dollars. Total?".format
    )
    format_median = ("Given " + "{} " * 12 + "what is the median of these").format
    format_table = ("the values " + "{} " * 12).format
    items = [
        format_train(120, 2, 5),
        format_money("Tom", 3, "Ada", 5, "Lev", 7),
        format_median(*range(12)),
        format_table(*range(20, 32)),
    ]
    cases = {
        items[0]: (0, 1.0, False),
        format_train(90, 3, 7): (0, 1.0, True),
        format_train(3, 3, 3): (None, None, None),
        format_train(90, 3, 7).replace("How", "and then: How"): (0, 1.0, True),
        items[1]: (1, 1.0, False),
        format_money("Mia", 4, "Kim", 6, "Raj", 8): (1, 1.0, True),
        format_median(*range(50, 62)): (2, 1.0, True),
        items[3]: (3, 1.0, False),
        format_table(*range(50, 62)): (None, None, None),
    }
    docs_df = documents(
        spark,
        [
            (i, f"{generate_text(i, 30)} {text} {generate_text(-i, 30)}")
            for i, text in enumerate(cases)
        ],
    )
    flagged_df = flag_contamination(docs_df, benchmark(spark, items))
    rows = sorted(records(flagged_df), key=lambda row: row["doc_id"])
    assert {
        text: (row["item_id"], row["coverage"], row["reparameterised"])
        for text, row in zip(cases, rows)
    } == cases
    assert has_no_python_udfs(flagged_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "clean"),
        (None, SHORT_QUESTION),
        (3, SHORT_QUESTION),
        (3, SHORT_QUESTION),
        (4, f"{generate_text(1, 200_000)} {SHORT_QUESTION}"),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'stale' AS item_id")
    flagged_rows = records(
        flag_contamination(
            docs_df, benchmark(spark, [None, "", SHORT_QUESTION, SHORT_QUESTION])
        )
    )
    clean, contaminated = (0, None, None), (2, 2, 1.0)
    expected = [
        (1, *clean),
        (2, *clean),
        (None, *clean),
        (None, *contaminated),
        (3, *contaminated),
        (3, *contaminated),
        (4, *contaminated),
    ]
    actual = [
        (row["doc_id"], row["n_items"], row["item_id"], row["coverage"])
        for row in flagged_rows
    ]
    assert Counter(actual) == Counter(expected)
    assert passed_through(flagged_rows)


def test_empty_tables(spark):
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, [SHORT_QUESTION])
        ).count()
        == 0
    )
    assert (
        not flag_contamination(
            documents(spark, [(1, SHORT_QUESTION)]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_contamination_matches_ngram_overlap_on_sample_data(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_sample_table(sample_dir, "benchmark")
        )
    )
    expected = {
        doc["doc_id"]: bool(extract_ngrams(doc["text"]) & benchmark_ngrams)
        for doc in read_sample_table(sample_dir, "documents")
    }
    flagged_rows = records(queries.benchmark_contamination(spark, sample_dir))
    assert {
        row["doc_id"]: row["contaminated"] for row in flagged_rows
    } == expected and any(expected.values())
