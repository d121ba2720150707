"""Columns are added and widened as row images change, and the evolved schema persists across restarts."""

from decimal import Decimal
from functools import reduce
from itertools import permutations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    NullType,
    StringType,
)

from rowtide.functions.types import EXACT_NUMBER, widen
from rowtide.schemas import UNAVAILABLE_VALUE
from rowtide.sources.topics import FolderSource
from rowtide.streaming import typed_table
from rowtide.streaming.typed_table import EvolvingTable
from tests.builders import bag, make_bronze_df, write_stream_file, event, record


def test_widening_does_not_depend_on_order():
    types = [
        NullType(),
        LongType(),
        EXACT_NUMBER,
        DoubleType(),
        BooleanType(),
        StringType(),
        ArrayType(LongType()),
    ]
    for permutation in permutations([*types, ArrayType(NullType())], 3):
        assert reduce(widen, permutation, NullType()) == reduce(
            widen, sorted(permutation, key=str), NullType()
        )


def test_schema_evolves_across_restarts(spark, checkpoint, tmp_path):
    history_df = make_bronze_df(
        spark, event(1, 1, "r", score=1, fax="007"), event(9, 1, "r")
    )

    def restart_with(*envelopes):
        write_stream_file(
            f"{tmp_path}/topic", [record(0, envelope) for envelope in envelopes]
        )
        table = EvolvingTable(spark, f"{tmp_path}/table", history_df)
        table.start(FolderSource(f"{tmp_path}/topic").stream(spark), checkpoint).wait()
        return dict(table.read().dtypes), {
            row.id: row.asDict(recursive=True) for row in table.read().collect()
        }

    types, rows = restart_with(event(2, 2, score=2, vip=True), event(9, 8, "d"))
    assert types.pop("rescued") == "map<string,string>"
    assert types == {
        "id": "bigint",
        "lsn": "bigint",
        "fax": "string",
        "score": "bigint",
        "vip": "boolean",
    }
    assert {key: row["vip"] for key, row in rows.items()} == {1: None, 2: True}

    types, rows = restart_with(
        event(3, 3, score=2.5, place={"city": "Ås"}), event(9, 4)
    )
    assert (types["score"], types["place"]) == ("decimal(38,18)", "struct<city:string>")
    assert {key: row["score"] for key, row in rows.items()} == {1: 1.0, 2: 2.0, 3: 2.5}

    nonstandard_fields = {"Score": True, "after json": [1]}
    types, rows = restart_with(
        event(4, 5, score="B", place={"zip": 7}, **nonstandard_fields)
    )
    assert {key: row["score"] for key, row in rows.items()} == {
        1: "1",
        2: "2",
        3: "2.5",
        4: "B",
    }
    assert (rows[1]["fax"], rows[3]["place"]) == ("007", {"city": "Ås", "zip": None})
    assert (rows[4]["score_"], rows[4]["after_json_"]) == (True, [1])


def test_no_value_is_rounded_or_lost(spark, checkpoint, tmp_path, monkeypatch):
    monkeypatch.setattr(typed_table, "MAX_COLUMNS", 3)
    snapshot_events = [
        event(key, 1, "r", cents=key, rate=9007199254740993, notes="real")
        for key in range(1, 100)
    ]
    stream_events = [
        event(1, 3, cents="12.50", notes=UNAVAILABLE_VALUE),
        event(2, 2, "d"),
        event(2, 3, "c", cents=0.5, notes=UNAVAILABLE_VALUE, rare=[1]),
        *[b'{"after":{"id":3,"rate":12345678901234567.89},"source":{"lsn":3},"op":"u"}']
        * 10,
    ]
    write_stream_file(
        f"{tmp_path}/topic",
        [record(offset, value) for offset, value in enumerate(stream_events)],
    )
    table = EvolvingTable(
        spark, f"{tmp_path}/table", make_bronze_df(spark, *snapshot_events)
    )
    table.start(FolderSource(f"{tmp_path}/topic").stream(spark), checkpoint).wait()
    assert set(
        bag(
            table.read()
            .where("id <= 4")
            .selectExpr("id", "cents", "rate", "notes", "to_json(rescued)")
        )
    ) == {
        (1, None, None, "real", r'{"cents":"\"12.50\""}'),
        (2, None, None, None, '{"cents":"0.5","rare":"[1]"}'),
        (3, None, Decimal("12345678901234567.89"), None, None),
        (4, 4, Decimal(9007199254740993), "real", None),
    }
