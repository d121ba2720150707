"""Read bronze data, regardless of which job wrote it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rowtide.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from rowtide.session import prepare
from rowtide.storage.tables import VersionedTable


def read_bronze(spark: SparkSession, *locations: str) -> DataFrame:
    """Read a table's history from any combination of streaming output, Parquet files and versioned tables.

    Backfilled and repaired events are stored separately from the streaming output, so a full history
    often spans multiple locations.
    """
    dfs = (
        _read_location(prepare(spark), location).select(*BRONZE_COLUMNS)
        for location in locations
    )
    return reduce(lambda left, right: left.union(right), dfs)


def _read_location(spark: SparkSession, location: str) -> DataFrame:
    table = VersionedTable(spark, location)
    return (
        table.read()
        if table.exists()
        else spark.read.schema(BRONZE_SCHEMA).parquet(location)
    )
