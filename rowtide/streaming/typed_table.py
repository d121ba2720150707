"""A typed table whose schema evolves with the row images of a CDC stream."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from rowtide.functions.documents import (
    with_column_evaluated_once,
    text,
    value_at,
    with_parsed_json,
    with_json_fields,
)
from rowtide.functions.tokens import mask_tokens, mask_marker, unmask_tokens
from rowtide.functions.types import (
    EXACT_NUMBER,
    parse_variant_schema,
    normalize_column_names,
    to_parquet_ddl,
    widen,
)
from rowtide.operators.changes import CHANGE_ORDER, get_changes
from rowtide.operators.events import row_changes
from rowtide.operators.skew import last_per_key
from rowtide.schemas import UNAVAILABLE_VALUE
from rowtide.storage.scratch import materialize
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.runner import Checkpoint, StreamJob, start_applying

# A column is widened to fit a value kind once that kind reaches this fraction of the field's values.
WIDENING_SHARE = 0.05

# Row images with dynamic keys would grow the schema without bound. Only the most frequent fields get columns
# and the rest are rescued. Nested values whose type string exceeds the length limit remain JSON strings.
MAX_COLUMNS = 500
MAX_TYPE_LENGTH = 10_000

_CHANGE_COLUMNS = ["id", *CHANGE_ORDER]
_STATE_COLUMNS = [*_CHANGE_COLUMNS, "last_known"]
_SCALAR_TYPES = {
    "integer": LongType(),
    "decimal": EXACT_NUMBER,
    "boolean": BooleanType(),
    "null": NullType(),
}
_KINDS = [*_SCALAR_TYPES, "text", "array", "object"]


class EvolvingTable:
    """A table with one column per row image field, each typed to fit the field's common values.

    A mismatched value, such as a string in a numeric field, is null in its column and stored as JSON in
    the `rescued` map. When the change log omits `long_field`, the row keeps its last known value.

    The image schema is committed with the data, so it survives restarts. Each batch is an upsert, even
    if it adds columns, which read as null from older files. Only type widening rewrites the table, using the
    stored images so that no value is cast twice. Fields dropped from the source keep their columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bronze: DataFrame | None = None,
        long_field: str = "notes",
    ):
        self._bronze = bronze
        self._long_field = long_field
        self._table = VersionedTable(spark, folder, fold=_get_latest_records)

    def start(self, records: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        """Start ingesting one table's change records, backfilling from `bronze` on the first run."""
        checkpoint.claim(records.sparkSession, self._table.path)
        if self._bronze is not None and not self._table.exists():
            self._absorb(get_changes(self._bronze))
        events_df = row_changes(records).select(*_CHANGE_COLUMNS)
        return start_applying(events_df, self._apply, [self._table], checkpoint)

    def read(self) -> DataFrame:
        """Return non-deleted rows with `id`, the `lsn` of their latest change, the typed columns and `rescued`."""
        df = self._table.read().where("op <> 'd'")
        image_type = self.image_type()
        if StructField(self._long_field, StringType()) in image_type.fields:
            column_name = _get_column_names(image_type)[
                image_type.names.index(self._long_field)
            ]
            last_known = F.when(
                F.col(column_name) == UNAVAILABLE_VALUE, F.col("last_known.content")
            )
            df = df.withColumn(column_name, last_known.otherwise(F.col(column_name)))
        return df.drop("op", "after_json", "last_known")

    def image_type(self) -> StructType:
        return StructType.fromJson(
            self._table.get_property("image_type", StructType().jsonValue())
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table.has_batch(batch_id):
            self._absorb(batch_df, batch_id=batch_id)

    def _absorb(self, changes_df: DataFrame, **properties: object) -> None:
        changes_df = materialize(_with_last_known(changes_df, self._long_field))
        current_schema = self.image_type()
        kind_counts = {
            name: Counter(counts)
            for name, counts in self._table.get_property("tallies", {}).items()
        }
        new_schema = _evolve_schema(current_schema, kind_counts, changes_df)
        properties |= {"image_type": new_schema.jsonValue(), "tallies": kind_counts}
        if new_schema.fields[: len(current_schema)] == current_schema.fields:
            self._table.append(
                _apply_schema(_get_latest_records(changes_df), new_schema), **properties
            )
        else:
            existing_df = self._table.read().select(*_STATE_COLUMNS)
            self._table.replace(
                _apply_schema(
                    _get_latest_records(existing_df.union(changes_df)), new_schema
                ),
                **properties,
            )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, ["id"], CHANGE_ORDER, "max(last_known) AS last_known")


def _with_last_known(rows: DataFrame, long_field: str) -> DataFrame:
    """Add the log position and `content` of `long_field` as `last_known`, or null if omitted. Deletes clear `content`."""
    last_known_sql = "struct(lsn, op, IF(op = 'd', NULL, content) AS content)"
    return with_json_fields(rows, "after_json", content=text(long_field)).selectExpr(
        *_CHANGE_COLUMNS,
        f"IF(op <> 'd' AND content = '{UNAVAILABLE_VALUE}', NULL, {last_known_sql}) AS last_known",
    )


def _with_parsed_members(rows: DataFrame) -> DataFrame:
    """Add `members`, a map from each field name to its `kind`, exact `json` and VARIANT `value`.

    The VARIANT stores high-precision numbers as strings so they can be cast to decimal without rounding.
    """
    marked_df = with_column_evaluated_once(rows, "mark", mask_marker("after_json"))
    parsed_df = with_parsed_json(
        with_column_evaluated_once(
            marked_df, "exact", mask_tokens("after_json", "mark")
        ),
        "exact",
        "image",
    )
    decimal_pattern = r"^-?(\d{1,20}(\.\d{1,18})?|\d(\.\d{1,9})?E-?\d)$"
    kind_sql = f"""CASE left(schema_of_variant(member.value), 4) WHEN 'VOID' THEN 'null' WHEN 'BOOL' THEN 'boolean'
        WHEN 'BIGI' THEN 'integer' WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object'
        ELSE IF(member.json RLIKE r'{decimal_pattern}', 'decimal', 'text') END"""
    values_sql = f"map_filter({value_at('image', data_type='MAP<STRING, VARIANT>')}, (name, value) -> name <> 'id')"
    json_sql = unmask_tokens("to_json(value)", "mark")
    serialized_sql = f"transform_values({values_sql}, (name, value) -> struct(value AS value, {json_sql} AS json))"
    unmarked_sql = "IF(mark IS NULL, member.value, parse_json(replace(to_json(member.value), mark, '')))"
    member_sql = (
        f"struct({kind_sql} AS kind, member.json AS json, {unmarked_sql} AS value)"
    )
    members_df = with_column_evaluated_once(
        parsed_df,
        "members",
        f"transform_values({serialized_sql}, (name, member) -> {member_sql})",
    )
    return members_df.select(*rows.columns, "members")


def _evolve_schema(
    known: StructType, tallies: dict[str, Counter[str]], changes_df: DataFrame
) -> StructType:
    """Return the `known` schema evolved to fit `changes_df`, updating the per-kind counts in `tallies` in place."""
    members_df = _with_parsed_members(changes_df.select("after_json")).selectExpr(
        "explode(members) AS (name, member)"
    )
    nested_schema = "schema_of_variant_agg(IF(member.kind IN ('array', 'object'), member.value, NULL))"
    stats_df = members_df.groupBy("name", "member.kind").agg(
        F.expr("count(*) AS seen"),
        F.expr(
            f"IF(length({nested_schema}) > {MAX_TYPE_LENGTH}, 'STRING', {nested_schema}) AS shape"
        ),
    )
    ranked_df = stats_df.orderBy(
        F.col("name").isin(known.names).desc(), F.desc("seen"), "name", "kind"
    )
    stats = ranked_df.limit(MAX_COLUMNS * len(_KINDS)).collect()
    field_names = list(dict.fromkeys([*known.names, *(row.name for row in stats)]))[
        :MAX_COLUMNS
    ]
    types = {field.name: field.dataType for field in known} | dict.fromkeys(
        sorted(field_names[len(known) :]), NullType()
    )
    stats = [row for row in stats if row.name in types and row.kind != "null"]
    for name, kind, count, _ in stats:
        tallies.setdefault(name, Counter())[kind] += count
    for name, kind, _, nested_schema in stats:
        if tallies[name][kind] >= WIDENING_SHARE * tallies[
            name
        ].total() or kind in _get_compatible_kinds(types[name]):
            inferred_type = (
                parse_variant_schema(nested_schema)
                if kind in ("array", "object")
                else _SCALAR_TYPES.get(kind, StringType())
            )
            widened_type = widen(types[name], inferred_type)
            types[name] = (
                widened_type
                if len(widened_type.simpleString()) <= MAX_TYPE_LENGTH
                else StringType()
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _get_compatible_kinds(data_type: DataType) -> list[str]:
    """Return the value kinds that a column of `data_type` can store losslessly."""
    if isinstance(data_type, StringType):
        return _KINDS
    nested_kinds = {ArrayType: ["array"], StructType: ["object"]}.get(
        type(data_type), []
    )
    return [
        *nested_kinds,
        *(
            kind
            for kind, scalar_type in _SCALAR_TYPES.items()
            if widen(data_type, scalar_type) == data_type
        ),
    ]


def _get_column_names(image_type: StructType) -> list[str]:
    return normalize_column_names(image_type.names, [*_STATE_COLUMNS, "rescued"])


def _apply_schema(rows: DataFrame, image_type: StructType) -> DataFrame:
    def cast_field(field: StructField) -> Column:
        member = F.col("members")[field.name]
        value = F.try_variant_get(member["value"], "$", to_parquet_ddl(field.dataType))
        value = value.cast(to_parquet_ddl(field.dataType, column_names=True))
        return F.when(member["kind"].isin(_get_compatible_kinds(field.dataType)), value)

    compatible_keys = [
        f"{kind}:{field.name}"
        for field in image_type
        for kind in _get_compatible_kinds(field.dataType)
    ]
    unmatched = F.map_filter(
        "members",
        lambda name, member: ~F.concat_ws(":", member["kind"], name).isin(
            compatible_keys
        ),
    )
    rescued = F.when(
        F.size(unmatched) > 0,
        F.transform_values(unmatched, lambda _, member: member["json"]),
    )
    columns = (
        cast_field(field).alias(name)
        for field, name in zip(image_type, _get_column_names(image_type))
    )
    return _with_parsed_members(rows).select(
        *_STATE_COLUMNS, *columns, rescued.alias("rescued")
    )
