"""Load tables from a data directory, each stored as `<name>.parquet` (a file or a directory of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide import schemas
from rowtide.session import prepare

# The schemas of exports and the database log depend on the captured table, so they are inferred from the files.
DECLARED_SCHEMAS = {
    "topic_records": schemas.RECORD_SCHEMA,
    "bronze_history": schemas.BRONZE_SCHEMA,
    "health_probes": schemas.PROBE_SCHEMA,
    "connectors": schemas.CONNECTOR_SCHEMA,
    "consumer_offsets": schemas.COMMIT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = prepare(spark).read
    if name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
