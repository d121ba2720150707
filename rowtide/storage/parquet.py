"""Plain Parquet outputs that any engine can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.functions.documents import quote
from rowtide.storage.paths import SharedPath


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist yet."""
    if not SharedPath(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` to `path`, which must not exist, and return a DataFrame that reads the written files."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quote, df.columns))
    )


def append_parquet(df: DataFrame, path: str) -> None:
    """Append `df` to a Parquet directory without modifying existing files."""
    if (SharedPath(df.sparkSession, path) / "_spark_metadata").exists():
        raise ValueError(
            f"{path} belongs to a stream; its readers would not see appended files"
        )
    df.write.mode("append").parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
