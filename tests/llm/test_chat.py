"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rowtide.llm.chat import (
    ChatTemplate,
    audit_examples,
    expand_replies,
    trainable_text,
)
from tests.llm.corpus import records, has_no_python_udfs


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return df.selectExpr("*", "'mine' AS body", "'mine' AS end", "'mine' AS loss_start")


def parse_examples(examples_df, template=ChatTemplate()):
    parsed_df = examples_df.select(
        "conv_id", "example_no", template.read_turns(F.col("text")), trainable_text()
    )
    return {
        (row[0], row[1]): (list(map(tuple, row[2])), row[3])
        for row in parsed_df.collect()
    }


def test_expands_each_reply_into_example_with_context(spark):
    rows = [
        (1, 2, "user", "And?"),
        (1, 0, "user", "Hi"),
        (1, 3, "assistant", "No"),
        (1, 1, "assistant", "Yes 😀"),
    ]
    examples_df = expand_replies(
        turns(spark, [*rows, (1, 4, "user", "Bye"), (2, 0, "user", "Alone")])
    )
    first = "### user: Hi</turn>\n### assistant: Yes 😀</turn>\n"
    second = first + "### user: And?</turn>\n### assistant: No</turn>\n"
    actual = [
        (row["text"], row["text"][row["loss_start"] : row["loss_end"]], row["is_last"])
        for row in records(examples_df)
    ]
    assert sorted(actual) == [(first, "Yes 😀", False), (second, "No", True)]
    assert has_no_python_udfs(examples_df)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "|\n", "<|end|>")]
)
def test_control_strings_round_trip_in_a_long_conversation(spark, template):
    rng = random.Random(0)
    tokens = [
        "\\",
        "#",
        "<",
        "$1",
        "\n",
        " ",
        ":",
        "|",
        "x",
        template.opening,
        template.divider,
        template.closing,
    ]

    def make_random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(8)))

    messages = [
        ("assistant" if turn % 2 else make_random_text(), make_random_text())
        for turn in range(150)
    ]
    examples_df = expand_replies(
        turns(spark, [(1, turn, *row) for turn, row in enumerate(messages)]), template
    )
    expected = {
        (1, i): (messages[: 2 * i + 2], messages[2 * i + 1][1]) for i in range(75)
    }
    assert parse_examples(examples_df, template) == expected
    assert examples_df.where("is_last").first().text.count(template.closing) == 150


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "assistant", None),
        (None, 1, "assistant", None),
        (None, 1, None, "?"),
    ]
    examples_df = expand_replies(
        turns(spark, [*rows, (2, 0, "user", long_text)]), keep_unanswered=True
    )
    messages = [("", "?"), ("assistant", ""), ("assistant", ""), ("user", "last")]
    expected = {(None, i): (messages[: i + 2], "") for i in range(3)}
    assert parse_examples(examples_df) == expected | {
        (2, 0): ([("user", long_text)], "")
    }
    assert audit_examples(expand_replies(turns(spark, []))).count() == 0


def test_audit_hashes_turns_and_trainable_text(spark):
    messages = [
        ("user", "q"),
        ("assistant", "a\\"),
        ("assistant", "</turn>"),
        ("user", ""),
    ]
    examples_df = expand_replies(
        turns(spark, [(1, turn, *row) for turn, row in enumerate(messages)]),
        keep_unanswered=True,
    )
    (audit,) = records(audit_examples(examples_df))
    assert audit == {
        "conv_id": 1,
        "n_turns": 4,
        "turns_sha256": hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        ).hexdigest(),
        "loss_chars": 9,
        "loss_sha256": hashlib.sha256(b"a\\</turn>").hexdigest(),
        "formatted_chars": sum(len(row["text"]) for row in records(examples_df)),
        "n_examples": 3,
    }


@pytest.mark.parametrize("closing", ["#", "###", "\\end"])
def test_rejects_ambiguous_delimiters(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
