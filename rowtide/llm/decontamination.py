"""Find benchmark items in a corpus, even with other numbers, names or units. Built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.frames import (
    pack_columns,
    row_key,
    filter_by_keys,
    sparse_join,
    unpack_columns,
    sanitized_text,
)
from rowtide.operators.skew import lookup_join
from rowtide.storage.scratch import materialize, materialize_with_metrics

# Typed placeholders. Words hold no punctuation, so none can be mistaken for these.
NUMBER, NAME, UNIT = "#", "@", "~"

# English words that stand for a number.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion""".split()

# Units of length, mass, volume, time, speed, money and proportion; they count as such after a number.
UNIT_WORDS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot
    feet ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup ms second
    minute min hour h day week month year mph kph cent dollar euro yen percent degree""".split()

# Up to so many 8-byte window hashes are broadcast. Beyond that, windows that pass a bitmap are shuffled.
MAX_BROADCAST_WINDOWS = 8_000_000

_WORD = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++){0,8}|[\p{Sc}%°]"
_IS_SLOT = f"IN ('{NUMBER}', '{NAME}', '{UNIT}')"


@dataclass(frozen=True)
class ContaminationRule:
    """What counts as a leak.

    Templates are compared in windows of `window` words. A shorter item is one window, and an item
    below `min_item_words` is no evidence of anything. Windows at the same distance form an alignment,
    whose slots must be filled consistently: a value of the item always has the same counterpart and
    the reverse, for at least `min_consistency` of the pairs. Of an alignment that is inconsistent, or
    almost all placeholders like a table of numbers, only the windows with equal values count. A document
    leaks an item if its alignments cover `min_words` of the item's words, or the share `min_coverage`.
    """

    window: int = 8
    min_item_words: int = 5
    min_consistency: float = 0.8
    min_words: int = 13
    min_coverage: float = 0.8


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add `contaminated` and `n_items`, the number of `benchmark` items (`item_id`, `text`) leaked.

    `item_id` is the best covered of them (the least on a tie), `coverage` the share of its words
    found, and `reparameterised` whether any slot holds another value; all three are null for a clean
    document. Case, punctuation and spacing are ignored. Null and empty texts match nothing, on
    either side, and repeated rows get the same verdict. An empty benchmark leaves all clean, and no
    documents give no rows. Ids may be null, and long texts are searched whole. Other columns of `docs`
    pass through unless named like a result; those of `benchmark` are ignored.
    """
    best = F.min(
        F.struct(
            (-F.col("coverage")).alias("lack"), "item_id", "coverage", "reparameterised"
        )
    )
    verdicts = (
        _find_leaks(docs, benchmark, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best.alias("best"))
    )
    return unpack_columns(
        sparse_join(pack_columns(docs, key=row_key()), verdicts, "key"),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("best.item_id"),
        coverage=F.col("best.coverage"),
        reparameterised=F.col("best.reparameterised"),
    )


def with_template(texts: DataFrame) -> DataFrame:
    """Replace `text` by its `words` and their `template`: lower-case words and typed placeholders.

    Any capitalised word is a name, wherever it stands, so a passage has the same template in every
    context.
    """
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    line = F.lower(F.regexp_replace(line, r" \p{Lu}\p{M}*+\p{Ll}[^ ]*+", f" {NAME}"))
    line = F.regexp_replace(
        line,
        rf" (?:\p{{N}}[^ ]*+|{_build_alternation_pattern(NUMBER_WORDS)})(?= )",
        f" {NUMBER}",
    )
    line = F.regexp_replace(
        line,
        rf" {NUMBER} (?:{_build_alternation_pattern(UNIT_WORDS)})(?:e?s)?(?= )",
        f" {NUMBER} {UNIT}",
    )
    line = F.regexp_replace(line, r" [\p{Sc}%°]", f" {UNIT}")
    worded = texts.withColumn(
        "words", F.regexp_extract_all(sanitized_text(), F.lit(_WORD), 0)
    ).drop("text")
    return worded.withColumn("template", F.split(F.trim(line), " "))


def _build_alternation_pattern(words: list[str]) -> str:
    """A pattern for the words that tests their first letter only once."""
    initials = sorted({word[0] for word in words})
    return "|".join(
        f"{first}(?:{'|'.join(word[1:] for word in words if word[0] == first)})"
        for first in initials
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Per document `key` and leaked `item_id`: its `coverage`, and whether it was `reparameterised`."""
    slots = f"""filter(
        transform(template, (word, at) -> struct(word, lower(item_words[at]) AS was, lower(get(words, at)) AS now)),
        slot -> slot.word {_IS_SLOT})"""
    matches = _match_windows(docs, benchmark, rule).withColumns(
        {
            "slots": F.expr(slots),
            "places": F.expr("sequence(item_start, item_start + width - 1)"),
        }
    )

    # An alignment has no more windows than its item has words, which bounds what is gathered here.
    item = ["key", "item_id", "item", "length"]
    alignments = matches.groupBy(*item, "shift").agg(
        _collect_array_union(F.col("places")).alias("places"),
        _collect_array_union(
            F.expr(f"filter(places, (place, at) -> template[at] NOT {_IS_SLOT})")
        ).alias("plain"),
        _collect_array_union(
            F.expr("IF(forall(slots, slot -> slot.was = slot.now), places, NULL)")
        ).alias("verbatim"),
        _collect_array_union(F.col("slots")).alias("slots"),
    )
    one_to_one = F.least(
        F.size(F.array_distinct("slots.was")), F.size(F.array_distinct("slots.now"))
    )
    convincing = (
        one_to_one >= rule.min_consistency * F.size("slots")
    ) & _is_informative(F.size("plain"), F.size("places"))
    counted = alignments.withColumn(
        "places", F.when(convincing, F.col("places")).otherwise(F.col("verbatim"))
    )

    def document_words(places: str) -> Column:
        return F.size(
            _collect_array_union(F.expr(f"transform({places}, place -> place + shift)"))
        )

    # A repetitive item also aligns with its exact copy a few words further on, which changes no value.
    covered = (
        counted.where("size(places) > 0")
        .groupBy(*item)
        .agg(
            F.size(_collect_array_union(F.col("places"))).alias("covered"),
            (document_words("places") > document_words("verbatim")).alias(
                "reparameterised"
            ),
        )
    )
    covered = covered.withColumn("coverage", F.col("covered") / F.col("length"))
    return covered.where(
        (F.col("covered") >= rule.min_words) | (F.col("coverage") >= rule.min_coverage)
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Item windows, each with the `words` of the same template that document `key` holds `shift` words on.

    Equal signatures seed an alignment. Along it, the windows that were signed with their values are
    then looked up by place and template alone, so that it spans all that the two templates share.
    """
    wanted, found = materialize_with_metrics(
        _build_item_windows(benchmark, rule),
        count="count(*)",
        widths="collect_set(width)",
        with_values="count_if(signature <> hash)",
    )

    def among_wanted(rows: DataFrame, key: str) -> DataFrame:
        if found["count"] > MAX_BROADCAST_WINDOWS:
            return filter_by_keys(rows, wanted, key)
        return rows.join(F.broadcast(wanted.select(key).distinct()), key)

    def likely_windows(texts: DataFrame) -> DataFrame:
        windows = _sliding_windows(
            with_template(texts), F.lit(sorted(found["widths"]) or [rule.window])
        )
        return _with_signature(among_wanted(windows, "hash"))

    texts = docs.select(row_key().alias("key"), "text")
    hits = materialize(
        among_wanted(likely_windows(texts), "signature").select(
            "key", "start", "signature", "words"
        )
    )
    items = wanted.withColumnsRenamed({"start": "item_start", "words": "item_words"})
    seeds = lookup_join(hits, items, ["signature"], "inner").withColumn(
        "shift", F.col("start") - F.col("item_start")
    )
    if not found["with_values"]:
        return seeds

    seeded = seeds.select("key", "item", "shift").distinct()
    gaps = lookup_join(seeded, items.where("signature <> hash"), ["item"], "inner")
    gaps = materialize(gaps.withColumn("start", F.col("item_start") + F.col("shift")))
    windows = likely_windows(filter_by_keys(texts, gaps, "key")).where(
        "signature <> hash"
    )
    return seeds.unionByName(
        gaps.join(
            windows.select("key", "start", "hash", "words"), ["key", "start", "hash"]
        )
    )


def _build_item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    # A copy in one case shows no names, so each item is also looked for without them.
    spellings = F.explode(F.array_distinct(F.array("text", F.lower("text")))).alias(
        "text"
    )
    items = benchmark.select("item_id", F.xxhash64("text").alias("item"), spellings)
    items = (
        with_template(items)
        .withColumn("length", F.size("words"))
        .where(F.col("length") >= rule.min_item_words)
    )
    return _with_signature(
        _sliding_windows(items, F.array(F.least(F.col("length"), F.lit(rule.window))))
    ).distinct()


def _sliding_windows(templates: DataFrame, widths: Column) -> DataFrame:
    """Every window of the given widths: its `start`, `width`, `words`, `template` and the template's `hash`."""
    # Naming both arrays here makes generated code compute them once per text, not once per window.
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words"), F.size("template")))
    )
    placed = templates.withColumn("start", starts).withColumn(
        "width", F.explode(widths)
    )
    cut = placed.where("start + width - 1 <= size(words)").withColumns(
        {name: F.slice(name, "start", "width") for name in ("words", "template")}
    )
    return cut.withColumn("hash", F.xxhash64("template"))


def _with_signature(windows: DataFrame) -> DataFrame:
    """Add what two windows must share: their template and, if that is almost all placeholders, their values.

    All tables of numbers have the same template, as do all headings. By that alone, each of their
    windows would be paired with every such window of the benchmark.
    """
    plain_words = F.size(
        reduce(F.array_remove, (NUMBER, NAME, UNIT), F.col("template"))
    )
    with_values = F.xxhash64("hash", F.lower(F.array_join("words", " ")))
    signature = F.when(
        _is_informative(plain_words, F.col("width")), F.col("hash")
    ).otherwise(with_values)
    return windows.withColumn("signature", signature)


def _is_informative(plain_words: Column, words: Column) -> Column:
    """Whether a template says anything without its values: five of its words are plain, or over a fifth."""
    return (plain_words >= 5) | (5 * plain_words > words)


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
