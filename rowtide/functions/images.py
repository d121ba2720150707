"""SQL expressions that serialize rows of any schema as compact JSON row images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.functions.documents import normalize_json_escapes, quote


def with_compact_json(df: DataFrame, **exprs: str) -> DataFrame:
    """Serialize structs to compact JSON columns, including null fields. A null struct stays null."""
    # Use two projections so each value is serialized once, as escape normalization references it three times.
    json_cols = {
        name: F.to_json(F.expr(expr), {"ignoreNullFields": "false"})
        for name, expr in exprs.items()
    }
    return df.withColumns(json_cols).withColumns(
        {name: F.expr(normalize_json_escapes(name)) for name in exprs}
    )


def timestamps_to_epoch_micros(value: str, data_type: DataType, depth: int = 0) -> str:
    """Recursively convert the timestamps in `value` to epoch microseconds."""
    if isinstance(data_type, TimestampType):
        return f"unix_micros({value})"
    if isinstance(data_type, TimestampNTZType):
        return (
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {value})"
        )
    if "timestamp" not in data_type.simpleString():
        return value
    lambda_var = f"item{depth}"
    if isinstance(data_type, ArrayType):
        element_expr = timestamps_to_epoch_micros(
            lambda_var, data_type.elementType, depth + 1
        )
        return f"transform({value}, {lambda_var} -> {element_expr})"
    if isinstance(data_type, MapType):
        element_expr = timestamps_to_epoch_micros(
            lambda_var, data_type.valueType, depth + 1
        )
        return (
            f"transform_values({value}, (key{depth}, {lambda_var}) -> {element_expr})"
        )
    assert isinstance(data_type, StructType)
    fields = ", ".join(
        f"{timestamps_to_epoch_micros(f'{value}.{quote(field.name)}', field.dataType, depth)}"
        f" AS {quote(field.name)}"
        for field in data_type
    )
    return f"IF({value} IS NULL, NULL, struct({fields}))"
