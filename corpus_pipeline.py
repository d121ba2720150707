"""Build a training sequence from a raw corpus: filter, deduplicate, decontaminate, redact and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.

In every stage, null text is treated as empty but stays null, long text is not truncated, and empty input
produces empty output. Each row with a null id is a separate document, and null is a valid source.
Duplicate rows are treated identically, except in deduplication, which keeps one. Extra columns pass
through regardless of name; the last stage overwrites any that collide with the columns it adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.curriculum import cyclic_schedule, plan_curriculum, training_order
from rowtide.llm.decontamination import flag_contamination
from rowtide.llm.frames import pack_columns, unpack_columns
from rowtide.llm.jaccard_join import drop_near_duplicates
from rowtide.llm.quality import score_quality
from rowtide.llm.queries import QUALITY_THRESHOLD, SCHEDULE_SHAPES, quality_model
from rowtide.llm.secret_scan import scan_secrets
from rowtide.sources.tables import load_table
from rowtide.storage.parquet import write_parquet
from rowtide.storage.scratch import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. If there are no labels, all are dropped."""
    scored_df = score_quality(
        pack_columns(docs, text=F.col("text")), quality_model(spark, docs, sf_dir)
    )
    return unpack_columns(scored_df.where(F.col("quality_score") >= QUALITY_THRESHOLD))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (five-word shingle Jaccard >= 0.8), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even with different numbers, names or units."""
    packed_df = pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    flagged_df = flag_contamination(packed_df, load_table(spark, sf_dir, "benchmark"))
    return unpack_columns(flagged_df.where(~F.col("contaminated")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`, without dropping any documents."""
    scanned_df = scan_secrets(pack_columns(docs, text=F.col("text")))
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_columns(scanned_df, text=F.col("redacted"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence, with one row per document occurrence, sorted by `position`."""
    plan = plan_curriculum(docs, cyclic_schedule(docs, SCHEDULE_SHAPES))
    return training_order(plan)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each reads the previous stage's Parquet output from shared scratch space."""
    docs = load_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
