"""Predefined queries that run the operators on the tables in a data directory.

They read `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding). `queries_sql` has SQL equivalents where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.attention import GatedAttention
from rowtide.llm.cross_entropy import cross_entropy_difference
from rowtide.llm.curriculum import cyclic_schedule, plan_curriculum
from rowtide.llm.decontamination import flag_contamination
from rowtide.llm.frames import flag_by_keys, row_key, sanitized_text, word_count
from rowtide.llm.jaccard_join import jaccard_components
from rowtide.llm.multi_index import nearest_neighbours
from rowtide.llm.quality import fit_quality_model, score_quality
from rowtide.llm.secret_scan import BASE_RULES, LEARNED_KIND, scan_secrets
from rowtide.llm.surrogates import replace_with_surrogates
from rowtide.llm.token_counts import count_tokens
from rowtide.sources.tables import load_table
from rowtide.storage.scratch import materialize

# Weights at the start, middle and end of training: decreasing, peaking and increasing. They average 5, 2 and 1.
SCHEDULE_SHAPES = ((7, 5, 3), (1, 3, 1), (0.25, 1, 1.75))

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.7

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.rowtide.surrogateSecret"


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, ordered by first position."""
    doc_sizes = materialize(
        load_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    plan = plan_curriculum(
        doc_sizes, cyclic_schedule(doc_sizes, SCHEDULE_SHAPES), F.col("size")
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    ).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, searching all embeddings."""
    vectors = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with the replacement spans.

    The key is read from `spark.rowtide.surrogateSecret`. If unset, it defaults to a digest of the
    original corpus, which keeps reruns reproducible without publishing a key in the code.
    """
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    key = spark.conf.get(SURROGATE_KEY_SETTING, None) or str(
        tuple(
            docs.agg(
                F.bit_xor(row_key()), F.bit_xor(F.xxhash64("text", "doc_id"))
            ).first()
        )
    )
    replaced = replace_with_surrogates(docs, key.encode())
    count = F.size("surrogates").cast("long")
    return replaced.select(
        "doc_id",
        "text",
        count.alias("n_replaced"),
        _format_spans(F.col("surrogates")).alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of full base-rule matches, plus all spans, including learned ones."""
    scanned = scan_secrets(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("matches", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_matches = F.filter("matches", lambda span: span.kind != LEARNED_KIND)
    return scanned.select(
        "doc_id",
        *map(count_matches, BASE_RULES),
        F.sha2(_format_spans(base_matches), 256).alias("base_sha256"),
        _format_spans(F.col("matches")).alias("spans"),
        count_matches(LEARNED_KIND),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    return jaccard_components(
        load_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1024-token context window."""
    token_counts = count_tokens(
        load_table(spark, data_dir, "documents"), "byte_bpe_50k.json"
    )
    n_bytes = F.octet_length(sanitized_text()).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, load_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the subset labelled high quality and the full corpus."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_labels = load_table(spark, data_dir, "labels").where("quality = 1")
    return cross_entropy_difference(
        flag_by_keys(docs, positive_labels, "doc_id", "is_good"), F.col("is_good")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label, if any, was held out from training."""
    docs = load_table(spark, data_dir, "documents")
    return score_quality(docs, quality_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> GatedAttention:
    """Fit a classifier on the quality labels in `data_dir`, excluding a deterministic 25% holdout set."""
    labels = load_table(spark, data_dir, "labels").where(~_is_holdout())
    return fit_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
