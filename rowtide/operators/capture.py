"""Convert tables and database logs to change events and keyed topic records.

A *change* has the columns `db_name`, `schema_name`, `table_name`, `lsn`, `commit_ts`, `op`, and the
row images `before` and `after` as structs with the source table's schema.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import quote
from rowtide.functions.images import with_compact_json, timestamps_to_epoch_micros
from rowtide.functions.times import timestamp_literal
from rowtide.operators.events import Envelope

TABLE_COLUMNS = ["db_name", "schema_name", "table_name"]

# The op code for each kind of log entry; snapshot rows use `r`.
OP_CODES = {"insert": "c", "update": "u", "delete": "d", "truncate": "t"}
ROW_CHANGE_KINDS = ("insert", "update", "delete")

# A single change produces at most a delete, its tombstone and an insert.
MAX_RECORDS_PER_CHANGE = 3

_COMMIT_TIME_EXPRS = [
    "unix_millis(commit_ts) AS ts_ms",
    "unix_micros(commit_ts) AS ts_us",
    "try_multiply(unix_micros(commit_ts), 1000L) AS ts_ns",
]


class TableName(NamedTuple):
    db_name: str
    schema_name: str
    table_name: str

    def as_columns(self) -> dict[str, Column]:
        return {column: F.lit(name) for column, name in self._asdict().items()}


def snapshot_to_changes(
    snapshot: DataFrame, table: TableName, snapshot_ts: datetime, lsn: int = 0
) -> DataFrame:
    """Convert each snapshot row to an `r` change to initialize the table's history."""
    images = snapshot.selectExpr(
        "'r' AS op", "IF(false, struct(*), NULL) AS before", "struct(*) AS after"
    )
    return images_to_changes(images, table, snapshot_ts, lsn)


def images_to_changes(
    images: DataFrame, table: TableName, commit_ts: datetime, lsn: int
) -> DataFrame:
    """Add the table name, LSN and commit time to rows with `op`, `before` and `after`, e.g. from `diff_tables`."""
    return images.withColumns(table.as_columns()).selectExpr(
        *TABLE_COLUMNS,
        f"{lsn}L AS lsn",
        f"{timestamp_literal(commit_ts)} AS commit_ts",
        "op",
        "before",
        "after",
    )


def log_to_changes(log: DataFrame) -> DataFrame:
    """Convert a decoded database log to one change per LSN. Unknown change kinds get a null `op`."""
    op_cases = " ".join(f"WHEN '{kind}' THEN '{op}'" for kind, op in OP_CODES.items())
    return log.selectExpr(
        *TABLE_COLUMNS,
        "lsn",
        "commit_ts",
        f"CASE change_kind {op_cases} END AS op",
        "old_row AS before",
        "new_row AS after",
    ).dropDuplicates(["lsn"])


def to_records(
    changes: DataFrame,
    envelope: Envelope = Envelope.WRAPPED,
    key: str = "id",
    split_key_changes: bool = False,
    emit_tombstones: bool = True,
    timed_source: bool = True,
    first_seq: str = "1",
) -> DataFrame:
    """Serialize routed changes as records with JSON strings in `msg_key` and `msg_value`.

    `seq` numbers the records of each change, starting at the SQL expression `first_seq`.

    With `emit_tombstones`, a tombstone follows each delete so that log compaction can remove the key.
    With `split_key_changes`, an update that changes the key becomes a delete and an insert;
    otherwise consumers would keep the old key forever. With `timed_source`, `source` also includes the
    commit time, which point-in-time restores require.
    """
    old_key = f"before.{quote(key)}"
    new_key = f"after.{quote(key)}"
    key_changed = (
        f"coalesce(op = 'u' AND {old_key} <> {new_key}, false)"
        if split_key_changes
        else "false"
    )
    delete_ops = "'d', 'tombstone'" if emit_tombstones else "'d'"
    exploded = _with_epoch_timestamps(changes).selectExpr(
        "*",
        f"{key_changed} AS moved",
        f"""posexplode(CASE WHEN {key_changed} THEN array({delete_ops}, 'c')
            WHEN op = 'd' THEN array({delete_ops}) ELSE array(op) END) AS (place, part)""",
    )
    events = exploded.selectExpr(
        "topic",
        "db_name",
        "lsn",
        f"place + {first_seq} AS seq",
        "commit_ts",
        "IF(moved AND part = 'c', NULL, before) AS before",
        "IF(moved AND part <> 'c', NULL, after) AS after",
        f"{_source_struct_expr(timed_source)} AS source",
        "part AS op",
        *_COMMIT_TIME_EXPRS,
    )
    value_expr = "struct(before, after, source, op, ts_ms, ts_us, ts_ns)"
    if envelope != Envelope.FLAT:
        value_expr = f"named_struct('payload', {value_expr})"
    row_key = f"coalesce({new_key}, {old_key})"
    return with_compact_json(
        events, msg_value=f"IF(op = 'tombstone', NULL, {value_expr})"
    ).selectExpr(
        "topic",
        "db_name",
        "lsn",
        "seq",
        f"{row_key} AS id",
        f"IF({row_key} IS NULL, NULL, to_json(struct({row_key} AS {quote(key)}))) AS msg_key",
        "msg_value",
        "commit_ts AS record_ts",
    )


def changes_to_bronze(
    changes: DataFrame, key: str = "id", timed_source: bool = True
) -> DataFrame:
    """Convert changes directly to the bronze rows that publishing and ingesting them would produce."""
    return with_compact_json(
        with_json_images(changes), source_json=_source_struct_expr(timed_source)
    ).selectExpr(
        f"CAST(coalesce(after.{quote(key)}, before.{quote(key)}) AS BIGINT) AS id",
        "before_json",
        "after_json",
        "source_json",
        "op",
        *_COMMIT_TIME_EXPRS,
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame, key: str = "id") -> DataFrame:
    """Compute the inserts, updates and deletes between two exports of a table.

    Returns the key, `op`, the structs `before` and `after`, and `changed_columns` for updates. Only
    net changes are detected. Raises ValueError on a null or duplicate key.
    """
    if old_df.dtypes != new_df.dtypes:
        raise ValueError(
            f"the exports have different columns: {old_df.dtypes} and {new_df.dtypes}"
        )
    _require_unique_keys(old_df, new_df, key)
    joined = old_df.selectExpr(quote(key), "struct(*) AS before").join(
        new_df.selectExpr(quote(key), "struct(*) AS after"), key, "full"
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(F.expr(_column_changed_expr(*column)), F.lit(column[0]))
            for column in old_df.dtypes
        ),
    )
    op_expr = (
        "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END"
    )
    return (
        joined.withColumn("op", F.expr(op_expr))
        .withColumn("changed_columns", F.when(F.expr("op = 'u'"), changed_columns))
        .where("op <> 'u' OR changed_columns <> ''")
        .select(key, "op", "before", "after", "changed_columns")
    )


def with_json_images(changes: DataFrame) -> DataFrame:
    """Add `before_json` and `after_json`."""
    return with_compact_json(
        _with_epoch_timestamps(changes), before_json="before", after_json="after"
    )


def _source_struct_expr(include_commit_time: bool) -> str:
    commit_time = ", 'ts_ms', unix_millis(commit_ts)" if include_commit_time else ""
    return f"named_struct('db', db_name, 'schema', schema_name, 'table', table_name, 'lsn', lsn{commit_time})"


def _with_epoch_timestamps(changes: DataFrame) -> DataFrame:
    return changes.withColumns(
        {
            image: F.expr(
                timestamps_to_epoch_micros(image, changes.schema[image].dataType)
            )
            for image in ("before", "after")
        }
    )


def _column_changed_expr(column: str, data_type: str) -> str:
    old, new = f"before.{quote(column)}", f"after.{quote(column)}"
    if data_type.startswith("map<"):
        old, new = (f"to_json(sort_array(map_entries({expr})))" for expr in (old, new))
    elif "map<" in data_type:
        old, new = f"to_json({old})", f"to_json({new})"
    return f"NOT ({old} <=> {new})"


def _require_unique_keys(old_df: DataFrame, new_df: DataFrame, key: str) -> None:
    keys = old_df.selectExpr("'old' AS export", f"{quote(key)} AS key").union(
        new_df.selectExpr("'new' AS export", f"{quote(key)} AS key")
    )
    for invalid in (
        keys.groupBy("export", "key").count().where("key IS NULL OR count > 1").take(1)
    ):
        reason = (
            "is null"
            if invalid.key is None
            else f"= {invalid.key!r} occurs {invalid['count']} times"
        )
        raise ValueError(
            f"{key} {reason} in the {invalid.export} export; a key must be unique and filled"
        )
