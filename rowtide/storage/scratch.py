"""Checkpoint intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowtide.storage.paths import ManagedCheckpoint, ManagedFolder, SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_dataframes: ContextVar[list[DataFrame]] = ContextVar("short_lived")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local master may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint root."""
    return str(ManagedFolder(spark, get_checkpoint_root(spark), prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint to avoid recomputation in plans that reuse them."""
    spark = rows.sparkSession
    root = SharedPath(spark, get_checkpoint_root(spark)).qualified()
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(root):
        spark.sparkContext.setCheckpointDir(root)
    checkpointed_df = rows.checkpoint()
    _scoped_dataframes.get([]).append(checkpointed_df)
    return checkpointed_df


@contextmanager
def short_lived_checkpoints() -> Iterator[None]:
    """Delete checkpoints materialized within the block on exit, so streaming jobs do not accumulate them."""
    checkpointed_dfs: list[DataFrame] = []
    token = _scoped_dataframes.set(checkpointed_dfs)
    try:
        yield
    finally:
        _scoped_dataframes.reset(token)
        for df in checkpointed_dfs:
            ManagedCheckpoint(df).remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the given SQL aggregates in the same pass."""
    observation = Observation()
    columns = (F.expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items())
    return materialize(rows.observe(observation, *columns)), observation.get


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rowtide-", ignore_cleanup_errors=True)
