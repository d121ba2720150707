import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from rowtide.llm import jaccard_join, queries, queries_sql, tiles
from rowtide.llm.count_tree import CountTree
from rowtide.llm.jaccard_join import Shingling, drop_near_duplicates, jaccard_components
from tests.builders import LARGE_DATA_CONF, session_settings
from tests.expected import assert_matches_sql
from tests.llm.corpus import documents, passed_through, generate_text, records


def brute_force_clusters(rows, shingle_size, threshold):
    shingles = {}
    for doc_id, text in rows:
        tokens = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
    components, link_counts = {doc_id: {doc_id} for doc_id in shingles}, Counter()
    for a, b in itertools.combinations(shingles, 2):
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b]):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
            link_counts.update((a, b))
    return {
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    }


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_count_tree_pairs_match_brute_force():
    rng = np.random.default_rng(0)
    threshold = Fraction(3, 5)
    vectors, groups = rng.poisson(3, (150, 8)).astype(np.uint8), rng.integers(
        3, size=150
    )
    sizes = vectors.sum(axis=1, dtype=np.int64)
    order = np.lexsort((sizes, groups))
    vectors, groups, sizes = vectors[order], groups[order], sizes[order]
    expected = [
        (a, b)
        for a, b in itertools.combinations(range(150), 2)
        if groups[a] == groups[b]
        and int(np.minimum(vectors[a], vectors[b]).sum())
        >= threshold * int(np.maximum(vectors[a], vectors[b]).sum())
    ]
    assert (
        sorted(CountTree(groups, sizes, vectors).close_pairs(threshold, np.not_equal))
        == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 10), Fraction(4, 5), Fraction(1)])
def test_candidate_pairs_share_a_vector_width(threshold):
    shingling = Shingling(5, threshold)
    for size in (1, 512, 513, 640, 641, 2048, 2049, 9000):
        for smaller_size in range(shingling.least_overlap(size), size + 1):
            assert shingling.widths(smaller_size)[-1] in shingling.widths(size)


def test_finds_all_links_across_slices_of_large_groups(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(tiles, "SLICE_SETS", 8)
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 90)
    words = generate_text(3, 700).split()
    texts = [
        *(apply_random_edits(original, seed, 1 + seed % 4) for seed in range(70)),
        *[original] * 20,
        *(
            f"{boilerplate} {generate_text(seed, seed % 25)}"
            for seed in range(100, 150)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(words[:length]) for length in (420, 500, 530, 700)),
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        actual = records(jaccard_components(documents(spark, rows), count_links=True))
    assert {tuple(row.values()) for row in actual} == brute_force_clusters(
        rows, 5, Fraction(4, 5)
    )


def test_saturated_shingle_frequency_table_is_bounded_and_preserves_links(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_SAMPLED", 1)
    monkeypatch.setattr(jaccard_join, "COMMONNESS_SLOTS", 32)
    rows = list(
        enumerate(
            apply_random_edits(generate_text(seed % 6, 150), seed, 1 + seed % 4)
            for seed in range(48)
        )
    )
    docs_df = documents(spark, rows)
    collected_tables = []

    def spy_to_arrow(df, to_arrow=type(docs_df).toArrow):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    components_df = jaccard_components(docs_df)
    assert list(map(len, collected_tables)) == [32]
    expected = {row[:3] for row in brute_force_clusters(rows, 5, Fraction(4, 5))}
    assert {tuple(row.values()) for row in records(components_df)} == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 60_000)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Ab\vÉ", 1, 4),
        (5, " aB  É", 1, 4),
        (5, " aB  É", 1, 4),
        (6, "ab é", 1, 6),
        (None, "ab é", 1, None),
        (7, "a b c d e f g h", 4, 7),
        (8, "a b c d e f g h i", 5, 7),
        (9, "a b c d e f g", 3, 9),
        (10, long_text, 59_996, 10),
        (11, long_text + " more", 59_997, 10),
    ]
    actual = records(jaccard_components(documents(spark, [case[:2] for case in cases])))
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_counts_links_for_edge_case_rows(spark):
    text = generate_text(6, 200)
    other_text = generate_text(7, 200)
    cases = [
        (1, None, 0),
        (2, "", 0),
        (3, text, 3),
        (3, text, 3),
        (4, text, 3),
        (None, text, 0),
        (5, text + " end", 3),
        (5, other_text, 1),
        (5, None, 0),
        (6, other_text + " end", 1),
        (7, "alone", 0),
    ]
    actual = records(
        jaccard_components(
            documents(spark, [case[:2] for case in cases]), count_links=True
        )
    )
    assert Counter((row["doc_id"], row["n_links"]) for row in actual) == Counter(
        case[::2] for case in cases
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_deduplication_keeps_one_row_per_component(spark, settings):
    text = generate_text(5, 200)
    rows = [
        (3, text),
        (2, text + " end"),
        (2, text + " end"),
        (4, "other"),
        (5, None),
        (None, text),
    ]
    with session_settings(spark, settings):
        deduplicated = records(drop_near_duplicates(documents(spark, rows)))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [2, 4, 5, None]
    ) and passed_through(deduplicated)


def test_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    assert jaccard_components(documents(spark, []), count_links=True).count() == 0


def test_components_match_sql_on_sample_tables(spark, sample_dir):
    actual = queries.near_duplicate_components(spark, sample_dir).toArrow()
    assert_matches_sql(actual, queries_sql.NEAR_DUPLICATE_COMPONENTS, sample_dir)
