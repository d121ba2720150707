"""Column types for JSON images whose members come, go and change type.

Types only ever widen: unknown (only nulls seen) becomes anything, integers become exact decimals,
objects gain members, and kinds that do not mix become strings. The result is the same in any order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowtide.functions.documents import quote

# Holds every 64-bit integer, and fractions to 18 places, without rounding.
EXACT_NUMBER = DecimalType(38, 18)


def parse_variant_schema(described: str) -> DataType:
    """The type that `schema_of_variant` or its aggregate describes."""
    ddl = re.sub(r"(`[^`]*`)|OBJECT<", lambda hit: hit[1] or "STRUCT<", described)
    return widen(NullType(), DataType.fromDDL(ddl))


def widen(known: DataType, found: DataType) -> DataType:
    """The narrowest type that holds both. Known members keep their place; new ones follow."""
    if isinstance(found, VariantType):
        return StringType()
    if isinstance(found, DecimalType):
        whole_digits = EXACT_NUMBER.precision - EXACT_NUMBER.scale
        fits = (
            found.scale <= EXACT_NUMBER.scale
            and found.precision - found.scale <= whole_digits
        )
        found = EXACT_NUMBER if fits else StringType()
    if isinstance(found, StructType) and isinstance(known, (StructType, NullType)):
        members = {field.name: field.dataType for field in getattr(known, "fields", [])}
        for field in found:
            members[field.name] = widen(
                members.get(field.name, NullType()), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in members.items()]
        )
    if isinstance(found, ArrayType) and isinstance(known, (ArrayType, NullType)):
        return ArrayType(
            widen(getattr(known, "elementType", NullType()), found.elementType)
        )
    if isinstance(found, NullType):
        return known
    if isinstance(known, NullType) or known == found:
        return found
    return (
        EXACT_NUMBER if {known, found} == {LongType(), EXACT_NUMBER} else StringType()
    )


def to_parquet_ddl(data_type: DataType, column_names: bool = False) -> str:
    """The type as DDL that Parquet can store: what is still unknown becomes a string.

    With `column_names`, members are named by `plain_names`.
    """
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{to_parquet_ddl(data_type.elementType, column_names)}>"
    if isinstance(data_type, StructType) and data_type.fields:
        names = (
            normalize_column_names(data_type.names) if column_names else data_type.names
        )
        fields = (
            f"{quote(n)}: {to_parquet_ddl(f.dataType, column_names)}"
            for n, f in zip(names, data_type)
        )
        return f"STRUCT<{', '.join(fields)}>"
    return (
        "STRING"
        if isinstance(data_type, (NullType, StructType))
        else data_type.simpleString()
    )


def normalize_column_names(
    members: list[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Lower-case names that differ from each other and from the `reserved` ones; JSON names may be any text."""
    taken, names = set(reserved), []
    for member in members:
        name = re.sub(r"\W", "_", member.lower()) or "_"
        while name in taken:
            name += "_"
        taken.add(name)
        names.append(name)
    return names
