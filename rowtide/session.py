"""Spark session defaults for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# JSON allows duplicate keys, and the last value wins. Spark has no per-call option for this.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_SETTINGS = {
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs checkpoint intermediate results; let Spark clean them up once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("rowtide")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys in an externally created session, as parsing requires. Called by the sources."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    return spark


def object_store_settings(endpoint: str, path_style: bool = True) -> dict[str, str]:
    """Return settings that point `s3a://` paths at a self-hosted, S3-compatible object store."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
    }
