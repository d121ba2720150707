"""Mine message templates from stack traces to group recurring failures, without predefined patterns.

A message is a template with variable parameters. Among distinct messages with the same first token
and token count, constant tokens repeat at the same position while parameters vary. A token that is
much less frequent at its position than the message's median token is therefore treated as a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import with_column_evaluated_once
from rowtide.operators.outages import failed_tasks, root_cause_line
from rowtide.operators.skew import SizedDataFrame, lookup_join
from rowtide.storage.scratch import materialize

WILDCARD = "<*>"
NO_TRACE = "(no trace)"


def learn_templates(messages: DataFrame) -> DataFrame:
    """Return each distinct `message`'s `digest` and `template`. Non-leading tokens with digits are always masked."""
    lines = messages.distinct().selectExpr(
        f"{_digest('message')} AS digest", r"split(trim(message), r'\s+') AS words"
    )
    lines = with_column_evaluated_once(
        lines, "family", "xxhash64(words[0], size(words))"
    )
    tokens = materialize(
        lines.selectExpr("digest", "family", "posexplode(words) AS (place, word)")
    )
    join_keys = ["family", "place", "word"]
    token_counts = lookup_join(
        tokens, tokens.groupBy(*join_keys).count(), join_keys, "inner"
    )
    # Grouping by message bounds each collected list to the tokens of one line.
    lines = token_counts.groupBy("digest").agg(
        F.expr("sort_array(collect_list(struct(place, word, count))) AS words")
    )
    lines = with_column_evaluated_once(
        lines, "typical", "sort_array(words.count)[size(words) DIV 2]"
    )
    is_parameter = "w.place > 0 AND (2 * w.count <= typical OR w.word RLIKE '[0-9]')"
    return lines.selectExpr(
        "digest",
        f"array_join(transform(words, w -> IF({is_parameter}, '{WILDCARD}', w.word)), ' ') AS template",
    )


def assign_failure_kinds(probes: DataFrame) -> DataFrame:
    """Return each observed task failure with its `kind_id` and the two templates that define the kind.

    A kind is identified by the top-level message and the root cause. Stack frames and intermediate
    wrapper exceptions are ignored because they vary between occurrences of the same failure.
    """
    failures = materialize(
        failed_tasks(probes)
        .selectExpr(
            "probe_id",
            "place AS task_place",
            "connector",
            "ts",
            rf"coalesce(nullif(substring_index(trace, '\n', 1), ''), '{NO_TRACE}') AS message",
            f"coalesce(nullif({root_cause_line('trace')}, ''), '{NO_TRACE}') AS cause",
        )
        .distinct()
    )
    templates = SizedDataFrame.of(
        learn_templates(
            failures.selectExpr("explode(array(message, cause)) AS message")
        )
    )
    for column in ("message", "cause"):
        keyed = failures.selectExpr("*", f"{_digest(column)} AS digest")
        failures = lookup_join(
            keyed, templates.renamed("digest", f"{column}_template"), ["digest"]
        ).drop("digest")
    return failures.selectExpr(
        "xxhash64(message_template, cause_template) AS kind_id", "*"
    )


def summarize_failure_kinds(failures: DataFrame) -> DataFrame:
    """Summarize each kind: templates, occurrence and connector counts, first and last seen, and latest message."""
    return failures.groupBy("kind_id", "message_template", "cause_template").agg(
        F.expr("count(*) AS sightings"),
        F.expr("count(DISTINCT connector) AS connector_count"),
        F.expr("min(ts) AS first_seen"),
        F.expr("max(ts) AS last_seen"),
        F.expr("max(struct(ts, message)).message AS latest_message"),
    )


def _digest(column: str) -> str:
    """Return SQL that hashes `column` to a fixed-size key, to avoid copying a long line onto every token row."""
    return f"unhex(sha1({column}))"
