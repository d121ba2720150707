"""Turn conversations into training examples, one for each reply. Built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.frames import get_shuffle_parallelism, sanitized_text

# The examples of a conversation grow with the square of its length; one task makes at most so many.
EXAMPLES_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads `opening`, role, `divider`, text, `closing` and a line feed.

    Inside roles and texts, backslashes are doubled and a backslash follows the first character of
    every control string. So no text can open or close a turn, and every text can be read back.
    """

    opening: str = "### "
    divider: str = ": "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        for mark in (self.opening, self.divider, self.closing):
            overlaps_itself = any(
                mark.endswith(mark[:length]) for length in range(1, len(mark))
            )
            if len(mark) < 2 or "\\" in mark or overlaps_itself:
                raise ValueError(
                    f"{mark!r} needs two characters, no backslash, and an end unlike its start"
                )

    def header(self, role: Column) -> Column:
        escaped = _escape(role, self.opening, self.divider, self.closing)
        return F.concat(F.lit(self.opening), escaped, F.lit(self.divider))

    def body(self, text: Column) -> Column:
        return _escape(text, self.opening, self.closing)

    @property
    def footer(self) -> str:
        return self.closing + "\n"

    def read_turns(self, formatted: Column) -> Column:
        """The `role` and `text` of each turn in a formatted example."""

        def read(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.opening) + 1)),
                _quote_regex(self.divider),
                2,
            )
            return F.struct(
                unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, _quote_regex(self.footer)), ""), read
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """One example per reply: all turns before it as context, and only the reply under the loss mask.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. The result has
    `conv_id`, `example_no` (from 0), the formatted `text`, the mask as code point offsets
    `loss_start` and `loss_end` (exclusive), and `is_last`. With `keep_unanswered`, turns that no
    reply follows are kept in a last example whose mask is empty, so that nothing is lost.

    Null roles and texts are empty. Turns without a number come last, equal numbers go by role and
    text, and a repeated row is a repeated turn. Rows without `conv_id` form one conversation. An
    example is a single value, so a conversation must fit into one; nothing is ever cut. No rows give
    no examples.
    """
    ordered = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rendered = (
        turns.select(
            "conv_id",
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            sanitized_text().alias("text"),
        )
        .repartition("conv_id")
        .withColumn("body", template.body(F.col("text")))
        .withColumn(
            "piece",
            F.concat(template.header(F.col("role")), "body", F.lit(template.footer)),
        )
        .withColumn("end", F.sum(F.length("piece")).over(so_far))
        .withColumn("is_final", F.lead("role").over(ordered).isNull())
    )
    is_reply = F.col("role") == trainable_role
    loss_end = F.col("end") - len(template.footer)
    loss_start = loss_end - F.when(is_reply, F.length("body")).otherwise(0)
    cut = F.struct("end", loss_start.alias("loss_start"), loss_end.alias("loss_end"))
    ends_example = is_reply | (F.col("is_final") & F.lit(keep_unanswered))
    transcripts = rendered.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"], ""
        ).alias("transcript"),
        F.sort_array(F.collect_list(F.when(ends_example, cut))).alias("cuts"),
    )

    is_long = F.size("cuts") > EXAMPLES_PER_TASK
    firsts = F.explode(
        F.sequence(F.lit(0), F.size("cuts") - 1, F.lit(EXAMPLES_PER_TASK))
    )
    spread = transcripts.where(is_long).withColumn("first", firsts)
    spread = spread.repartition(
        get_shuffle_parallelism(turns.sparkSession), "conv_id", "first"
    )
    shares = (
        transcripts.where(~is_long).withColumn("first", F.lit(0)).unionByName(spread)
    )
    own_cuts = F.posexplode(
        F.slice("cuts", F.col("first") + 1, EXAMPLES_PER_TASK)
    ).alias("place", "cut")
    return shares.select("*", own_cuts).selectExpr(
        "conv_id",
        "first + place AS example_no",
        "left(transcript, cut.end) AS text",
        "cut.loss_start",
        "cut.loss_end",
        "first + place = size(cuts) - 1 AS is_last",
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read each conversation back from its formatted examples, to compare with what went in.

    Gives `n_turns` and `turns_sha256` (over role, line feed, text, line feed) from the last example,
    `loss_chars` and `loss_sha256` over all masked text in order, and all examples' `formatted_chars`.
    """
    read = examples.withColumn(
        "turns", F.when(F.col("is_last"), template.read_turns(F.col("text")))
    )
    lines = "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    read = read.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.expr(lines), 256).alias("turns_sha256"),
        F.struct("example_no", trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    gathered = read.groupBy("conv_id").agg(
        F.expr("max(n_turns) AS n_turns"),
        F.expr("max(turns_sha256) AS turns_sha256"),
        F.expr("array_join(sort_array(collect_list(reply)).text, '') AS loss"),
        F.expr("sum(chars) AS formatted_chars"),
        F.expr("count(*) AS n_examples"),
    )
    loss = [
        "CAST(length(loss) AS BIGINT) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
    ]
    return gathered.selectExpr(
        "conv_id", "n_turns", "turns_sha256", *loss, "formatted_chars", "n_examples"
    )


def trainable_text() -> Column:
    """What lies under the loss mask of an example, as it was before escaping."""
    return unescape(F.expr("substr(text, loss_start + 1, loss_end - loss_start)"))


def unescape(escaped: Column) -> Column:
    return F.regexp_replace(escaped, r"(?s)\\(.)", "$1")


def _escape(text: Column, *marks: str) -> Column:
    openers = "|".join(
        f"{_quote_regex(mark[0])}(?={_quote_regex(mark[1:])})" for mark in marks
    )
    return F.regexp_replace(text, rf"\\|{openers}", r"$0\\")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
