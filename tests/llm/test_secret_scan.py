"""Tests for secret scanning. All credentials are fake, random strings."""

import hashlib
import random
import re
import string

import pytest

from rowtide.llm import queries
from rowtide.llm.automata import Automaton, to_symbols
from rowtide.llm.secret_scan import learn_formats, scan_secrets
from tests.llm.corpus import (
    documents,
    passed_through,
    generate_text,
    records,
    read_sample_table,
)

ALPHANUMERIC = string.ascii_letters + string.digits


def keys(prefix, alphabet, length, count, seed=0):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def scan_with_base_rules(text, whole_matches=False):
    """Return (kind, start, end) spans using a simple reference implementation of the base rules."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def spans(row):
    return [tuple(span.values()) for span in row["secrets"]]


def test_state_merging_preserves_prefix_and_generalizes_body():
    automaton = Automaton.learn(keys("svc_", ALPHANUMERIC, 32, 400))
    (unseen_body,) = keys("", ALPHANUMERIC, 32, 1, seed=1)
    assert len(automaton.transitions) == 5
    valid_score, invalid_score = (
        automaton.log_likelihood(to_symbols(prefix + unseen_body))
        for prefix in ("svc_", "vsc_")
    )
    assert valid_score > invalid_score + 15


def test_learned_formats_detect_keys_outside_assignments(spark):
    training_texts = [
        f"{generate_text(i, 60)} api_key: {key}"
        for i, key in enumerate(keys("svc_", ALPHANUMERIC, 32, 150))
    ]
    (standalone_key,), (vendor_key,) = keys("svc_", ALPHANUMERIC, 32, 1, seed=1), keys(
        "ZK-", string.ascii_uppercase, 24, 1, seed=1
    )
    non_secrets = "nominalisomenaturalime 4111111111111111 some/long/path/to/a_file.txt ================"
    docs_df = documents(
        spark,
        [
            *enumerate(training_texts),
            (-1, f"é {standalone_key}. {non_secrets} {vendor_key}"),
        ],
    )
    examples = [("vendor", key) for key in keys("ZK-", string.ascii_uppercase, 24, 100)]
    formats = learn_formats(
        docs_df,
        spark.createDataFrame(
            [*examples, (None, None)], "label STRING, credential STRING"
        ),
    )
    rows = {row["doc_id"]: row for row in records(scan_secrets(docs_df, formats))}
    assert rows.pop(-1)["redacted"] == f"é [SECRET]. {non_secrets} [SECRET]"
    assert all(spans(row) == scan_with_base_rules(row["text"]) for row in rows.values())


@pytest.mark.parametrize("length", [6, 10])
def test_detects_short_keys_outside_assignments(spark, length):
    training_texts = [
        f"{generate_text(i, 600)} api_key: {key}"
        for i, key in enumerate(keys("svc_", ALPHANUMERIC, length, 400))
    ]
    (standalone_key,) = keys("svc_", ALPHANUMERIC, length, 1, seed=1)
    non_secrets = "service McDonald snake_case 20250316 notes.txt"
    docs_df = documents(
        spark, [*enumerate(training_texts), (-1, f"é {standalone_key}. {non_secrets}")]
    )
    rows = {row["doc_id"]: row for row in records(scan_secrets(docs_df))}
    assert rows.pop(-1)["redacted"] == f"é [SECRET]. {non_secrets}"
    assert all(spans(row) == scan_with_base_rules(row["text"]) for row in rows.values())


def test_base_rules_handle_edge_case_rows(spark):
    digest = "0123456789abcdef" * 2
    texts = [
        None,
        "",
        f'😀 Token = "{digest}" and AKIA{"X" * 16}, but not AKIA{"X" * 15} or {digest[:23]}',
        "token: token: abcdefgh, PASSWD='abcdef' secret=short toKen=abcdefgh ſecret=abcdefgh",
        f"{generate_text(1, 100_000)} apikey={'z' * 5000}",
    ]
    rows = records(
        scan_secrets(
            documents(spark, [(None, text) for text in texts * 2]).selectExpr(
                "*", "1 AS secrets"
            )
        )
    )
    assert len(rows) == 10 and passed_through(rows)
    for row in rows:
        assert [
            span for span in spans(row) if span[0] != "format"
        ] == scan_with_base_rules(row["text"])
    redacted = {row["text"]: row["redacted"] for row in rows}
    assert redacted[None] is None and redacted[texts[2]].startswith(
        '😀 Token = "[SECRET]" and [SECRET], but'
    )


def test_corpus_without_rows_or_credentials(spark):
    assert records(scan_secrets(documents(spark, []))) == []
    assert (
        spans(
            records(scan_secrets(documents(spark, [(1, "incomprehensibilities")])))[0]
        )
        == []
    )


def test_match_includes_key_name_but_only_value_is_redacted(spark):
    training_texts = [
        f"{generate_text(i, 60)} api_key: {key}"
        for i, key in enumerate(keys("svc_", ALPHANUMERIC, 32, 150))
    ]
    (standalone_key,) = keys("svc_", ALPHANUMERIC, 32, 1, seed=1)
    formats = learn_formats(documents(spark, list(enumerate(training_texts))))
    (row,) = records(
        scan_secrets(
            documents(spark, [(1, f"{standalone_key} passwd: 'qwerty'")]), formats
        )
    )
    assert [tuple(span.values()) for span in row["matches"]] == [
        ("format", 0, 36),
        ("assign", 37, 52),
    ]
    assert spans(row) == [("format", 0, 36), ("assign", 46, 52)]
    assert row["redacted"] == "[SECRET] passwd: '[SECRET]'"


def test_assignment_findings_start_at_key_name(spark, tmp_path):
    expected = {
        None: "",
        "secret=short": "",
        "token: token: abcdefgh": "",
        "db_password=qwerty": "assign:3:18",
        f'😀 {{"Api_Key" : "{"0a" * 12}"}}': "assign:4:40,hex:16:40",
        f"AKIA{'X' * 11}TOKEN=AKIA{'7' * 24}": "access:0:20,assign:15:49,access:21:49,hex:25:49",
    }
    documents(spark, list(enumerate(expected))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = records(queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id"))
    for row, expected_spans in zip(rows, expected.values(), strict=True):
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("format")
            )
            == expected_spans
        )
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_findings_match_base_rules_on_sample_tables(spark, sample_dir):
    findings = {
        row["doc_id"]: row
        for row in records(queries.secret_findings(spark, sample_dir))
    }
    for doc in read_sample_table(sample_dir, "documents"):
        row, expected = findings[doc["doc_id"]], scan_with_base_rules(
            doc["text"], whole_matches=True
        )
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert (row["spans"], row["base_sha256"]) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )
