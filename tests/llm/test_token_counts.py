import itertools
import os
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import queries
from rowtide.llm.token_counts import MergeTable, count_tokens
from tests.llm.corpus import (
    documents,
    passed_through,
    generate_text,
    records,
    read_sample_table,
)

VOCABULARY_FILE = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'LL",
    "aaaaa",
    "000",
    "é",
    "😀",
]
EDGE_CASE_STRINGS += [".", ",", "\u2003", "\u3000", "\x7f", "×", "я"]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def table(folder):
    return MergeTable.load(folder / VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library_counts(folder):
    tokenizer = Tokenizer.from_file(str(folder / VOCABULARY_FILE))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=6)).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_tokenizer(table, library_counts, texts):
    assert table.count(pa.array(texts)).tolist() == library_counts(texts)


def test_counts_match_reference_for_edge_case_combinations(table, library_counts):
    texts = list(map("".join, itertools.product(EDGE_CASE_STRINGS, repeat=3)))
    assert table.count(pa.array(texts)).tolist() == library_counts(texts)


def test_counts_match_reference_across_assigned_unicode_planes(table, library_counts):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{chr(code)}'s1" for code in code_points[i : i + 16])
        for i in range(0, len(code_points), 16)
    ]
    assert table.count(pa.array(texts)).tolist() == library_counts(texts)


def test_handles_edge_case_rows(spark, library_counts):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a" * 100_001,
        generate_text(1, 400_000),
        generate_text(2, 3000).replace(" ", ""),
    ]
    docs_df = documents(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'stale' AS n_tokens"
    )
    rows = records(count_tokens(docs_df, VOCABULARY_FILE))
    assert Counter((row["text"], row["n_tokens"]) for row in rows) == Counter(
        zip(texts, library_counts(texts))
    )
    assert passed_through(rows)
    assert records(count_tokens(documents(spark, []), VOCABULARY_FILE)) == []


def test_rejects_non_byte_level_vocabulary(folder):
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.load(folder / "word_bpe_49k.json")


def test_counts_match_reference_on_sample_tables(spark, sample_dir, library_counts):
    docs = read_sample_table(sample_dir, "documents")
    counts = library_counts(doc["text"] for doc in docs)
    expected = {
        (doc["doc_id"], len(doc["text"].encode()), count, count > 1024)
        for doc, count in zip(docs, counts)
    }
    assert {
        tuple(row.values())
        for row in records(queries.document_token_counts(spark, sample_dir))
    } == expected
