"""Tests for replacing PII with surrogates. All names, addresses and numbers are fictitious."""

import re
import unicodedata

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.entities import (
    GIVEN_NAMES,
    NAME_PREFILTER,
    find_mentions,
    iban_remainder,
    significant,
)
from rowtide.llm.stand_ins import apply_original_format, generate_surrogate
from rowtide.llm.surrogates import replace_with_surrogates
from tests.llm.corpus import (
    documents,
    passed_through,
    generate_text,
    records,
    read_sample_table,
)

KEY = b"made-up key"


def rewrite_texts(spark, texts, key=KEY):
    rows = records(
        replace_with_surrogates(documents(spark, list(enumerate(texts))), key)
    )
    return sorted(rows, key=lambda row: row["doc_id"])


def surrogates(row):
    return [row["text"][span["start"] : span["end"]] for span in row["surrogates"]]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def test_surrogates_preserve_format_and_have_valid_check_digits(spark):
    text = "Jo.Doe7@mail.example.com, +1 (202) 555-0143, 4111 1111 1111 1111, 10.20.130.4, 078-05-1120, "
    text += "GB82 WEST 1234 5698 7654 32, +44 20 7946 0958."
    (row,) = rewrite_texts(spark, [text])
    kinds = ["mailbox", "domain", "phone", "card", "ipv4", "ssn", "iban", "phone"]
    assert [span["kind"] for span in row["surrogates"]] == kinds
    assert shape(row["text"]) == shape(text) and not any(
        surrogate in text for surrogate in surrogates(row)
    )
    surrogate = dict(zip(kinds, map(significant, surrogates(row))))
    luhn_terms = [
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(surrogate["card"]))
    ]
    assert sum(digit // 10 + digit % 10 for digit in luhn_terms) % 10 == 0
    assert iban_remainder(surrogate["iban"]) == 1


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Holt met Mr. Zedrik Holt. Later ANNA left Holt.",
        "Ольга Петрова и Иван Петров",
        "Ask Anna Holt.",
    ]
    latin, cyrillic, other_doc = map(surrogates, rewrite_texts(spark, texts))
    anna, holt, zedrik = latin[:3]
    assert latin == [anna, holt, zedrik, holt, anna.upper(), holt] and other_doc == [
        anna,
        holt,
    ]
    assert (
        anna in GIVEN_NAMES["latin", "female"]
        and anna != "Anna"
        and holt != "Holt"
        and zedrik.endswith("o")
    )
    assert (
        cyrillic[0] in GIVEN_NAMES["cyrillic", "female"]
        and cyrillic[2] in GIVEN_NAMES["cyrillic", "male"]
    )
    assert re.fullmatch("[А-Я][а-я]{3}ова", cyrillic[1]) and re.fullmatch(
        "[А-Я][а-я]{3}ов", cyrillic[3]
    )


def test_mailbox_surrogate_matches_owner_name_surrogate(spark):
    texts = ["Ask Anna Holt.", "anna.holt@example.org", "ANNA_HOLT@example.org"]
    name, lower_email, upper_email = map(surrogates, rewrite_texts(spark, texts))
    assert lower_email[:2] == [part.lower() for part in name] and upper_email[:2] == [
        part.upper() for part in name
    ]


def test_generic_mailbox_surrogates_never_start_with_a_given_name():
    names = tuple(name.lower() for names in GIVEN_NAMES.values() for name in names)
    assert not any(
        generate_surrogate(KEY, "mailbox", f"kilo{i}").startswith(names)
        for i in range(40_000)
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Dr. Okafor agreed, and Okafor signed.", [("Okafor", "surname")] * 2),
        (
            "Frau Prof. Dr. Wiebke Tamm",
            [("Wiebke", "female_name"), ("Tamm", "surname")],
        ),
        ("Professor Rin Oda", [("Rin", "neutral_name"), ("Oda", "surname")]),
        ("Это госпожа Белова.", [("Белова", "surname")]),
        ("قال السيد خوري إن خوري هنا", [("خوري", "surname")] * 2),
        ("श्रीमती शर्मा आईं", [("शर्मा", "surname")]),
    ],
)
def test_detects_names_after_titles_in_any_script(text, expected):
    def get_scripts(word):
        return {unicodedata.name(letter).split()[0] for letter in word}

    mentions = find_mentions(text)
    assert [(text[start:end], kind) for start, end, kind, _ in mentions] == expected
    assert pc.match_substring_regex(text, NAME_PREFILTER).as_py()
    for start, end, kind, value in mentions:
        surrogate = apply_original_format(
            text[start:end], kind, generate_surrogate(KEY, kind, value)
        )
        assert surrogate != text[start:end] and get_scripts(surrogate) == get_scripts(
            text[start:end]
        )


def test_phone_surrogate_ignores_formatting_and_depends_on_key(spark):
    texts = ["call (202) 555-0143", "or +1 202.555.0143"]
    first, second = (
        significant(surrogates(row)[0]) for row in rewrite_texts(spark, texts)
    )
    assert (
        first
        == second
        != generate_surrogate(b"another made-up key", "phone", "2025550143")
    )


def test_surrogates_remain_unique_despite_collisions(spark, as_if_large):
    # The input uses 90 of the 100 two-digit mailboxes, so most candidates collide and many must be lengthened.
    originals = [str(number) for number in range(10, 100)]
    rows = rewrite_texts(spark, [f"{mailbox}@example.org" for mailbox in originals * 2])
    generated = [surrogates(row)[0] for row in rows]
    assert (
        generated[:90] == generated[90:]
        and len(set(generated)) == 90
        and not set(generated) & set(originals)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["@", ".com", " ", "Mr ", "Anna ", "İß", "Ǆ", "4111", "-"])
        | st.text(max_size=4)
    )
)
def test_every_mention_has_a_surrogate(fragments):
    text = "".join(fragments)
    for start, end, kind, value in find_mentions(text):
        assert apply_original_format(
            text[start:end], kind, generate_surrogate(KEY, kind, value)
        )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000) + " at 192.0.2.77"
    non_pii_rows = [
        (1, None),
        (2, ""),
        (3, "Version 1.2.3.4.5 of 2024-01-15 costs 1234.56. Anna Anna Anna"),
    ]
    docs_df = documents(
        spark, [*non_pii_rows, (None, long_text), (None, long_text)]
    ).selectExpr("*", "1 AS surrogates")
    rows = records(replace_with_surrogates(docs_df, KEY))
    assert {
        (row["doc_id"], row["text"]) for row in rows if not row["surrogates"]
    } == set(non_pii_rows)
    first, second = (row["text"] for row in rows if row["doc_id"] is None)
    assert (
        first == second != long_text
        and first[:-10] == long_text[:-10]
        and passed_through(rows)
    )


def test_empty_corpus_and_missing_key(spark):
    assert rewrite_texts(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        rewrite_texts(spark, [], key=b"")


def test_replaces_all_pii_in_sample_tables(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\b(?:\d+\.){3}\d+\b|\(\d{3}\)\s\d{3}-\d{4}"
    )
    rewritten = {
        row["doc_id"]: row["text"]
        for row in records(queries.personal_data_surrogates(spark, sample_dir))
    }
    for doc in read_sample_table(sample_dir, "documents"):
        pii_values = pii_pattern.findall(doc["text"])
        assert not any(value in rewritten[doc["doc_id"]] for value in pii_values)
        assert pii_values or rewritten[doc["doc_id"]] == doc["text"]
