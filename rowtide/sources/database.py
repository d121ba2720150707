"""Read a source table in parallel over JDBC, for a snapshot or a comparison."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][\w$]*(\.[A-Za-z_][\w$]*)*")


@dataclass(frozen=True)
class Database:
    """A JDBC database. `options` holds the credentials and any other connection properties."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    fetch_size: int = 10_000

    def read_table(self, spark: SparkSession, table: str, key: str = "id") -> DataFrame:
        """Read the full table over parallel connections, range-partitioned on an integer key.

        The connections do not share a transaction. Record the log position before reading and start
        capture from there: replaying those changes corrects any rows modified during the read.
        """
        bounds_df = (
            spark.read.format("jdbc").options(**self.bounds_options(table, key)).load()
        )
        lower_bound, upper_bound = bounds_df.first()
        options = self.scan_options(table, key, lower_bound, upper_bound)
        return spark.read.format("jdbc").options(**options).load()

    def bounds_options(self, table: str, key: str) -> dict[str, str]:
        _validate_identifiers(table, key)
        query = f"SELECT min({key}) AS lowest, max({key}) AS highest FROM {table}"
        return {"url": self.url, "query": query, **self.options}

    def scan_options(
        self, table: str, key: str, lower_bound: int | None, upper_bound: int | None
    ) -> dict[str, str]:
        _validate_identifiers(table, key)
        options = {"url": self.url, "dbtable": table, "fetchsize": str(self.fetch_size)}
        if lower_bound is not None:
            options.update(
                partitionColumn=key,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=str(self.connections),
            )
        return {**options, **self.options}


def _validate_identifiers(*names: str) -> None:
    for name in names:
        if not _IDENTIFIER_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain table or column name")
