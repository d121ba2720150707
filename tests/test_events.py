"""Tests for parsing raw payloads into bronze rows. All payloads are synthetic, and some are deliberately malformed."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.functions.documents import array_length, integer, text, with_json_fields
from rowtide.operators.events import (
    Envelope,
    ParsedRecords,
    accepted_events,
    classify_records,
    may_have_op,
    rejected_records,
    to_bronze,
)
from rowtide.operators.records import decode_values, label_records, repair_rejects
from rowtide.schemas import BRONZE_COLUMNS, CUSTOMERS_TOPIC
from rowtide.sources.topics import FolderSource
from tests.builders import (
    bag,
    collect_sorted_column,
    compact,
    event,
    get_physical_plan,
    make_topic_df,
)

# Maps each payload to its expected non-null bronze columns.
VALID_PAYLOADS = {
    b'{"schema":{},"payload":{"after":{"id":1},"op":"c"}}': {
        "id": 1,
        "after_json": '{"id":1}',
        "op": "c",
    },
    b'{"before":{"id":1},"after":null,"op":"d"}': {
        "id": 1,
        "before_json": '{"id":1}',
        "op": "d",
    },
    b'{"before":{"id":9},"after":{"id":0}}': {
        "id": 0,
        "before_json": '{"id":9}',
        "after_json": '{"id":0}',
    },
    b'{"before":{"id":9},"after":{}}': {
        "id": 9,
        "before_json": '{"id":9}',
        "after_json": "{}",
    },
    b'{"before":[1],"after":{"id":1}}': {
        "id": 1,
        "before_json": "[1]",
        "after_json": '{"id":1}',
    },
    b'{"before":"{}","after":{"id":1}}': {
        "id": 1,
        "before_json": '"{}"',
        "after_json": '{"id":1}',
    },
    b' {"after":{ "z": "\\u00e9",\n "id": 1, "x": null }}\n': {
        "id": 1,
        "after_json": '{"z":"é","id":1,"x":null}',
    },
    b'{"\\u0070ayload":{"op":"t"},"op":7}': {"op": "t"},
    b'{"op":"c","op":"u"}': {"op": "u"},
    b'{"source":7,"ts_ns":9223372036854775807}': {
        "source_json": "7",
        "ts_ns": 2**63 - 1,
    },
    b"{}": {},
}

INVALID_PAYLOADS = {
    b'{"op":"a\xffb"}': "invalid_utf8",
    b'{"op":"\xed\xa0\x80"}': "invalid_utf8",
    b"": "invalid_json",
    b'{"op":"c"': "invalid_json",
    b"{'op':'c'}": "invalid_json",
    b'{"op":"c",}': "invalid_json",
    b'{"op":"c"} x': "invalid_json",
    b'{"op":"c"}]': "invalid_json",
    b'{"op":"c"},1': "invalid_json",
    b'{"source":NaN}': "invalid_json",
    b"[]": "invalid_envelope",
    b"null": "invalid_envelope",
    b'{"payload":null}': "invalid_envelope",
    b'{"payload":"{}"}': "invalid_envelope",
    b'{"after":"{}"}': "invalid_envelope",
    b'{"before":[1]}': "invalid_envelope",
    b'{"op":7}': "invalid_envelope",
    b'{"after":{"id":"7"}}': "invalid_envelope",
    b'{"after":{"id":7.0}}': "invalid_envelope",
    b'{"ts_ns":9223372036854775808}': "invalid_envelope",
}

LONGS = st.integers(-(2**63), 2**63 - 1)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)


def test_valid_payloads_populate_bronze_columns(spark):
    rows = to_bronze(make_topic_df(spark, *VALID_PAYLOADS), "msg_value").collect()
    actual = {
        bytes(row.msg_value): {c: row[c] for c in BRONZE_COLUMNS if row[c] is not None}
        for row in rows
    }
    assert actual == VALID_PAYLOADS


def test_invalid_payloads_are_rejected_with_reason(spark):
    rejects = rejected_records(
        make_topic_df(spark, None, *VALID_PAYLOADS, *INVALID_PAYLOADS)
    ).collect()
    assert {bytes(row.msg_value): row.reason for row in rejects} == INVALID_PAYLOADS


def test_parsed_and_raw_records_yield_same_events_and_rejects(spark):
    records = make_topic_df(spark, None, *VALID_PAYLOADS, *INVALID_PAYLOADS)
    parsed = ParsedRecords.of(records)
    assert bag(to_bronze(parsed, "log_offset")) == bag(to_bronze(records, "log_offset"))
    assert bag(rejected_records(parsed)) == bag(rejected_records(records))
    for conflicting_options in (
        {"envelope": Envelope.FLAT},
        {"key": "no"},
        {"name": text("after.name")},
    ):
        with pytest.raises(ValueError, match="judged records"):
            accepted_events(parsed, **conflicting_options)


def test_every_record_has_one_outcome(spark):
    records = make_topic_df(spark, None, b"", b"{}", b'{"payload":{}}')
    assert collect_sorted_column(classify_records(records), "outcome") == [
        "flat",
        "rejected",
        "tombstone",
        "wrapped",
    ]


@pytest.mark.parametrize(
    ("envelope", "ops"),
    [
        (Envelope.WRAPPED, ["w", None]),
        (Envelope.FLAT, [None, "f"]),
        (Envelope.AUTO, ["w", "f"]),
    ],
)
def test_mismatched_envelope_format_yields_nulls(spark, envelope, ops):
    bronze = to_bronze(
        make_topic_df(spark, b'{"payload":{"op":"w"}}', b'{"op":"f"}'),
        "log_offset",
        envelope=envelope,
    )
    assert dict(bronze.select("log_offset", "op").collect()) == dict(enumerate(ops))


def test_op_prefilter_matches_unicode_escapes(spark):
    records = make_topic_df(
        spark,
        b'{"op":"d"}',
        b'{"op" : "\\u0064"}',
        b'{"op":"u","after":{"id":1}}',
        b"\xff",
        None,
    )
    assert collect_sorted_column(records.where(may_have_op("d")), "log_offset") == [
        0,
        1,
    ]


def test_supports_custom_key_name(spark):
    assert collect_sorted_column(
        to_bronze(
            make_topic_df(spark, b'{"after":{"id":"x","item no":5}}'), key="item no"
        ),
        "id",
    ) == [5]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(LONGS, JSON_VALUES, st.booleans(), st.sampled_from([None, 2])),
        min_size=20,
        max_size=20,
    )
)
def test_row_images_are_normalized_to_compact_json(spark, cases):
    images = [{"content": content, "id": row_id} for row_id, content, *_ in cases]
    payloads = [
        json.dumps({"after": image}, ensure_ascii=ensure_ascii, indent=indent).encode()
        for image, (*_, ensure_ascii, indent) in zip(images, cases)
    ]
    assert collect_sorted_column(
        to_bronze(make_topic_df(spark, *payloads)), "after_json"
    ) == sorted(map(compact, images))


def test_large_payloads_are_not_truncated(spark):
    envelope = event(1, 1, notes='é"\\\n😀 ' * 200_000)
    assert collect_sorted_column(
        to_bronze(make_topic_df(spark, envelope)), "after_json"
    ) == [compact(envelope["after"])]


def test_payloads_exceeding_parser_limits_are_accepted_if_valid(spark):
    images = [
        compact({"id": 1, "notes": "x" * 21_000_000}),
        '{"id":2,"n":' + "7" * 1100 + "}",
    ]
    images.append(compact({"id": 3, "é" * 51_000: {"n" * 51_000: 1}}))
    payloads = [
        f'{{"after":{image}}}'.encode()
        for image in (*images, '{"id":3,"n":0' + "7" * 1100 + "}")
    ]
    assert (
        collect_sorted_column(to_bronze(make_topic_df(spark, *payloads)), "after_json")
        == images
    )


def test_decimal_precision_is_preserved(spark):
    image = r'{"id":1,"a":12345678901234567.89,"b":[1e400,-0.100000000000000001,2.5],"c":"1e400 \"7.1234567890123456"}'
    payload = f'{{"after": {image}, "source": 1.000000000000000001}}'.encode()
    assert set(
        bag(to_bronze(make_topic_df(spark, payload)), "after_json", "source_json")
    ) == {(image, "1.000000000000000001")}


def test_ingest_is_one_narrow_stage_that_parses_once(spark, odd_dir):
    records = FolderSource(f"{odd_dir}/topic_records.parquet").read(
        spark, [CUSTOMERS_TOPIC]
    )
    plan = get_physical_plan(to_bronze(records))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert (plan.count("parseJson"), plan.count("from_json")) == (1, 1)
    assert "EqualTo(topic" in plan
    assert "ReadSchema: struct<msg_value:binary,topic:string>" in plan
    assert "from_json" not in get_physical_plan(to_bronze(records).select("id", "op"))


def test_invalid_json_fields_are_nulled_independently(spark):
    documents = [
        '{"n":1,"a":{"t":"x"},"l":[null,{}]}',
        '{"n":"1","a":{"t":2},"l":[]}',
        '{"n":2,"a":[]}',
        '{"n":3}x',
    ]
    df = spark.createDataFrame(
        [(document,) for document in documents], "document STRING"
    )
    parsed_df = with_json_fields(
        df, "document", n=integer("n"), t=text("a.t"), size=array_length("l")
    )
    assert set(bag(parsed_df, "n", "t", "size")) == {
        (1, "x", 2),
        (None, None, 0),
        (2, None, None),
        (None, None, None),
    }


def test_invalid_utf8_is_replaced_per_unicode_standard(spark):
    payloads = [
        b"",
        b"a\xffb",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98x",
        b"\xc0\xaf",
        "é\r\n".encode(),
    ]
    decoded = [payload.decode(errors="replace") for payload in payloads]
    assert collect_sorted_column(
        decode_values(make_topic_df(spark, *payloads)), "value_text"
    ) == sorted(decoded)
    labels = collect_sorted_column(
        label_records(make_topic_df(spark, None, *payloads)), "label"
    )
    assert labels == ["TOMBSTONE", *sorted(f"VALUE: {content}" for content in decoded)]
    assert collect_sorted_column(
        decode_values(make_topic_df(spark, b"\xff"), strict=True), "value_text"
    ) == [None]


def test_only_known_encoding_errors_are_repaired(spark):
    valid_json = compact(event(1, 1, name="Zoë"))
    double_encoded = json.dumps(valid_json)
    rejects = make_topic_df(
        spark,
        valid_json.encode("latin-1"),
        double_encoded.encode(),
        json.dumps(double_encoded).encode(),
        valid_json[:-1].encode(),
    )
    image = '{"id":1,"name":"Zoë"}'
    assert set(bag(repair_rejects(rejects), "repair", "after_json")) == {
        ("latin1", image),
        ("unquoted", image),
    }
