"""Check plans on small inputs against hand-computed results, covering ties, nulls and boundary values.

All rows are synthetic, and the malformed ones are intentional. Times are in minutes since `START`.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from rowtide.plans import all_plans
from rowtide.schemas import CUSTOMERS_TOPIC as CUSTOMERS
from rowtide.schemas import ORDERS_TOPIC as ORDERS
from rowtide.schemas import UNAVAILABLE_VALUE as LEFT_OUT
from tests import builders
from tests.builders import (
    START,
    START_MS,
    bronze_row,
    write_stream_file,
    event,
    log_entry,
    probe,
    record,
    status,
)

HOUR, DAY = 60, 24 * 60
MARCH_9, MARCH_10, MARCH_11 = (START.date() + timedelta(days=days) for days in range(3))
UP, DOWN = status(), status("FAILED")

SCHEMAS = {
    "topic_records": builders.RECORDS_SCHEMA,
    "bronze_history": builders.BRONZE_HISTORY_SCHEMA,
    "wal_changes": builders.WAL_CHANGES_SCHEMA,
    "health_probes": builders.PROBES_SCHEMA,
    "customers_old": builders.CUSTOMERS_SCHEMA,
    "customers_new": builders.CUSTOMERS_SCHEMA,
    "connectors": builders.CONNECTORS_SCHEMA,
    "consumer_offsets": builders.COMMITS_SCHEMA,
}
EXAMPLES = {}


def example(plan, gives, **tables):
    EXAMPLES[plan] = tables, gives


def at(minute):
    return START + timedelta(minutes=minute)


def minute_to_epoch_ms(minute):
    return START_MS + minute * 60_000


def history(*envelopes):
    return list(map(bronze_row, envelopes))


def topic(*values, name=CUSTOMERS):
    """Build records one minute apart so that streams read them in multiple micro-batches."""
    return [
        record(offset, value, minute=offset, topic=name)
        for offset, value in enumerate(values)
    ]


def connector(name, tables="", prefix="p", db_name="sales", cluster=None):
    return dict(
        zip(
            builders.CONNECTORS_SCHEMA.names,
            [name, cluster, db_name, prefix, tables, name],
        )
    )


def commit(group, partition, offset, minute=0, name=CUSTOMERS):
    return dict(
        zip(builders.COMMITS_SCHEMA.names, [group, name, partition, offset, at(minute)])
    )


def make_tx_log_entry(tx_id, lsn, kind, old=None, new=None, table="customers"):
    return log_entry(lsn, kind, old and {"id": old}, new and {"id": new}, table) | {
        "tx_id": tx_id
    }


def make_tx_event(tx_id, lsn):
    return event(lsn, lsn) | {"source": {"lsn": lsn, "txId": tx_id}}


example(
    "route_changes_by_connector",
    wal_changes=[make_tx_log_entry(1, 1, "update", 1, 2)] * 2
    + [
        make_tx_log_entry(1, 2, "truncate"),
        make_tx_log_entry(1, 3, "delete", 5, table="x"),
    ],
    connectors=[
        connector("a", " public.customers,,public.customers "),
        connector("b", "public.X,public.*"),
    ],
    gives=[
        ("a", 1, "p.public.customers", "update", 2),
        ("a", 2, "p.public.customers", "truncate", None),
    ],
)
example(
    "capture_coverage_audit",
    wal_changes=[
        make_tx_log_entry(1, lsn, "insert", table=name)
        for lsn, name in enumerate("abcd")
    ]
    * 2,
    connectors=[
        connector("1", "public.a,public.b,public.C"),
        connector("2", "public.a"),
        connector("3", "public.b", "q"),
    ],
    gives=[
        ("sales", "public", "a", 1, 2, 1, 0, "published_twice"),
        ("sales", "public", "b", 1, 2, 2, 0, "captured"),
        ("sales", "public", "c", 1, 0, 0, 1, "wrong_case"),
        ("sales", "public", "d", 1, 0, 0, 0, "not_captured"),
    ],
)
example(
    "transaction_summary",
    wal_changes=[
        *[make_tx_log_entry(1, 1, "update", 1, 2)] * 2,
        make_tx_log_entry(1, 2, "delete", 2),
        make_tx_log_entry(1, 4, "insert", new=1, table="Customers"),
        make_tx_log_entry(2, 3, "truncate"),
    ],
    gives=[
        (1, 1, 4, START + timedelta(seconds=4), 3, 1, 1, 1, 0, 2, 3),
        (2, 3, 3, at(0.05), 1, 0, 0, 0, 1, 1, 0),
    ],
)
example(
    "transaction_replay_groups",
    wal_changes=[
        make_tx_log_entry(3, 1, "insert", new=1),
        make_tx_log_entry(1, 2, "update", 1, 2),
        make_tx_log_entry(2, 3, "delete", 2),
        make_tx_log_entry(4, 4, "insert", new=9),
        make_tx_log_entry(5, 5, "insert", new=1, table="other"),
        make_tx_log_entry(6, 6, "truncate", table="other"),
    ],
    gives=[
        (3, 1, 3, 1),
        (1, 1, 3, 2),
        (2, 1, 3, 3),
        (4, 4, 1, 1),
        (5, 5, 2, 1),
        (6, 5, 2, 2),
    ],
)
example(
    "bronze_hourly_folders",
    bronze_history=[
        {},
        *(
            bronze_row(event(1, 1), ts_ms)
            for ts_ms in (
                minute_to_epoch_ms(0),
                minute_to_epoch_ms(0),
                minute_to_epoch_ms(HOUR) - 1,
                minute_to_epoch_ms(HOUR),
                -1,
            )
        ),
    ],
    gives=[
        ("2025-03-09-00", 3, 1, minute_to_epoch_ms(0), minute_to_epoch_ms(HOUR) - 1),
        ("2025-03-09-01", 1, 1, minute_to_epoch_ms(HOUR), minute_to_epoch_ms(HOUR)),
        ("unknown", 2, 1, -1, -1),
    ],
)
example(
    "topic_latest_by_key",
    topic_records=[
        record(0, b"old", b"a", minute=9),
        record(1, None, b"a"),
        record(2, b"", b"a"),
        record(0, b"\xff", b"a", partition=1),
        record(3, b"gone", b"b"),
        record(4, None, b"b"),
        record(5, b"no key"),
    ],
    gives=[(CUSTOMERS, 0, 2, "a", "", 2), (CUSTOMERS, 1, 0, "a", "�", 0)],
)
example(
    "customers_current_state",
    bronze_history=history(
        event(
            1,
            5,
            email=" E",
            balance_cents="7",
            address={"city": "Ås", "postcode": 7},
            tags=[None],
            updated_at=-1,
        ),
        event(1, 4, "d"),
        event(2, 3, "c"),
        event(2, 3, "d"),
        event(3, 1, status="b", updated_at=minute_to_epoch_ms(1) * 1000),
        event(3, 1, status="a"),
    ),
    gives=[
        (1, 5, None, " E", None, None, None, None, "Ås", None, 1, None),
        (3, 1, None, None, None, None, "b", None, None, None, None, at(1)),
    ],
)
LIFECYCLE_HISTORY = history(
    event(1, 1, "c", 0, status="a"),
    *[event(1, 2, "u", 1, status="a", email="new")] * 2,
    event(1, 3, "u", 3, status="c"),
    event(1, 3, "u", 3, status="b"),
    event(1, 4, "d", 2),
    event(1, 5, "c", 6),
)
example(
    "customers_version_history",
    bronze_history=LIFECYCLE_HISTORY,
    gives=[
        (1, 1, "a", None, None, minute_to_epoch_ms(0), minute_to_epoch_ms(3), "change"),
        (1, 2, "b", None, None, minute_to_epoch_ms(3), minute_to_epoch_ms(3), "change"),
        (1, 3, "c", None, None, minute_to_epoch_ms(3), minute_to_epoch_ms(2), "delete"),
        (1, 4, None, None, None, minute_to_epoch_ms(6), None, None),
    ],
)
example(
    "status_transitions",
    bronze_history=LIFECYCLE_HISTORY
    + history(event(2, 1, "r", 0, status="a"), event(2, 2, "u", 1, status="b")),
    gives=[
        ("a", "b", 2, 2, 120_000),
        ("b", "c", 1, 1, 0),
        ("c", "(deleted)", 1, 1, -60_000),
    ]
    + [("(deleted)", "(none)", 1, 1, 240_000)],
)
example(
    "customers_daily_census",
    bronze_history=history(
        event(1, 1, "c", 0, status="a", balance_cents=5),
        event(2, 2, "c", DAY - 1, status="a"),
        event(1, 3, "d", 2 * DAY),
        event(2, 4, "u", 2 * DAY, balance_cents=-3),
        event(3, 5, "c", -(10**9)),
    ),
    gives=[(MARCH_9, "a", 2, 5), (MARCH_10, "a", 2, 5), (MARCH_11, None, 1, -3)],
)
example(
    "net_changes_per_day",
    bronze_history=history(
        *(event(1, 1, "c"), event(1, 2, "d")),
        *(event(2, 3, "c"), event(2, 4, n=1), event(2, 4, n=1), event(2, 5, "d", DAY)),
        *(event(3, 6, "d"), event(3, 7, "c"), event(4, 0, "r")),
    ),
    gives=[
        (MARCH_9, 2, "c", 4, '{"id":2,"n":1}', 2),
        (MARCH_10, 2, "d", 5, None, 1),
        (MARCH_9, 3, "u", 7, '{"id":3}', 2),
        (MARCH_9, 4, "u", 0, '{"id":4}', 1),
    ],
)
example(
    "log_replay_with_truncates",
    customers_new=[{"id": 1}, {"id": 2}, {"id": 3, "status": "kept"}],
    wal_changes=[
        *(
            make_tx_log_entry(1, 1, "update", 1, 4),
            make_tx_log_entry(1, 2, "delete", 2),
            make_tx_log_entry(1, 3, "delete", 77),
        ),
        *(
            make_tx_log_entry(2, lsn, kind, new=lsn, table="x")
            for lsn, kind in [(4, "insert"), (5, "truncate"), (6, "update")]
        ),
    ],
    gives=[
        ("sales", "public", "customers", 3, None, None, "kept", None, None),
        ("sales", "public", "customers", 4, None, None, None, None, 1),
        ("sales", "public", "x", 6, None, None, None, None, 6),
    ],
)
example(
    "field_level_changes",
    bronze_history=[
        bronze_row(event(1, 1))
        | {
            "before_json": '{"a":"x","b":null,"c":7,"d":1,"d":2,"e":"long","n":12345678901234567.89,"gone":1}',
            "after_json": f'{{"a":"X","b":{{"z":1,"é":2}},"c":"7","d":2,"e":"{LEFT_OUT}","n":12345678901234567.99}}',
        }
    ]
    * 2,
    gives=[(1, 1, "a", "x", "X"), (1, 1, "b", None, '{"z":1,"é":2}')]
    + [(1, 1, "n", "12345678901234567.89", "12345678901234567.99")],
)
example(
    "unavailable_notes_fill",
    bronze_history=history(
        *(
            event(1, lsn, notes=notes)
            for lsn, notes in enumerate(["real", LEFT_OUT, LEFT_OUT, None, LEFT_OUT])
        ),
        *(
            event(2, 1, notes="lost"),
            event(2, 2, "d"),
            event(2, 3, notes=LEFT_OUT),
            event(3, 9, notes=LEFT_OUT),
        ),
    ),
    gives=[(1, 1, True, "real", 0), (1, 2, True, "real", 0), (1, 4, True, None, 3)]
    + [(2, 3, False, None, None), (3, 9, False, None, None)],
)
example(
    "deleted_rows_recovery",
    bronze_history=history(
        *(event(1, 1, "d", n=1), event(1, 1, "d"), event(1, 2, "c")),
        *(event(2, 1, n=1), event(2, 1, n=2), event(2, 3, "d"), event(2, 3, "c")),
        event(2, 2, "d") | {"op": "u"},
        event(3, 1, "d"),
    ),
    gives=[
        (1, 1, '{"id":1,"n":1}', "event", True),
        (2, 3, '{"id":2,"n":2}', "history", False),
        (3, 1, None, "none", False),
    ],
)
ORDER_CUSTOMER_IDS = [1, 1, 3, 2, 9, "1"]
SALES_TABLES = {
    "customers_old": [
        {"id": 1, "segment": "old"},
        {"id": 2, "segment": "old"},
        {"id": 3, "segment": "old"},
    ],
    "topic_records": topic(
        event(2, 12, "d"),
        event(1, 9, segment="stale"),
        *[None] * 6,
        event(1, 10, segment="new"),
    )
    + topic(
        *(
            event(key, 9 + key, "c", customer_id=customer_id, total_cents=key)
            for key, customer_id in enumerate(ORDER_CUSTOMER_IDS, 1)
        ),
        event(1, 20, "u", DAY, customer_id=1, total_cents=10),
        *(event(7, 31, "d"), event(7, 30, "u", customer_id=9)),
        name=ORDERS,
    ),
}
example(
    "orders_with_customer_as_of",
    **SALES_TABLES,
    gives=[
        (1, 10, 1, 1, "log", "stale", None),
        (2, 11, 1, 2, "log", "new", None),
        (3, 12, 3, 3, "export", "old", None),
        (4, 13, 2, 4, "deleted", None, None),
        (5, 14, 9, 5, "none", None, None),
        (6, 15, None, 6, "none", None, None),
    ],
)
example(
    "orphan_orders",
    **SALES_TABLES,
    gives=[
        (4, 2, 4, "customer_deleted"),
        (5, 9, 5, "customer_unknown"),
        (6, None, 6, "no_customer_id"),
    ],
)
example(
    "enriched_orders_stream",
    **SALES_TABLES,
    gives=[
        (1, 20, None, 10, 1, True, 10, None, None, "new", None),
        (2, 11, None, 2, 1, True, 10, None, None, "new", None),
        (3, 12, None, 3, 3, True, None, None, None, "old", None),
        *(
            (key, 9 + key, None, key, customer_id, False, *[None] * 5)
            for key, customer_id in [(4, 2), (5, 9), (6, None)]
        ),
    ],
)
example(
    "warehouse_sales_build",
    **SALES_TABLES,
    gives=[
        (MARCH_9, None, "new", None, 2, 1, 12),
        (MARCH_9, None, "old", None, 1, 1, 3),
        (MARCH_9, None, None, None, 3, 2, 15),
    ],
)
example(
    "order_lifecycle_facts",
    topic_records=topic(
        event(1, 3, "u", 9, status="paid", total_cents=7),
        event(1, 1, "c", 1, status="placed"),
        event(1, 2, "u", 5, status="paid"),
        event(1, 4, "d", 20),
        name=ORDERS,
    ),
    gives=[(1, None, 7, "paid", True, at(1), at(5), None, None)],
)
example(
    "topic_record_census",
    topic_records=[
        *topic(None, b"{}", b'{"payload":{}}', b""),
        record(7, b"[]", b"key"),
    ],
    gives=[(CUSTOMERS, 0, 5, 1, 1, 1, 2, 4, 18, 0, 7)],
)
example(
    "offset_gaps",
    topic_records=[
        record(4, None),
        record(5, b"{", minute=9),
        record(8, None, minute=2),
        record(6, None, partition=1),
    ],
    gives=[(CUSTOMERS, 0, 6, 7, 2, at(9), at(2))],
)
example(
    "tombstone_pairing_audit",
    topic_records=[
        *(
            record(offset, value, b"a")
            for offset, value in enumerate([event(1, 1, "d")] * 2 + [None] * 2)
        ),
        *(
            record(4, event(2, 2, "d"), b"b"),
            record(5, b"{", b"b"),
            record(6, None, b"b"),
        ),
        *(record(7, event(3, 3, "d")), record(8, None)),
    ],
    gives=[(CUSTOMERS, 0, offset, "missing_tombstone") for offset in (0, 4, 7)]
    + [(CUSTOMERS, 0, offset, "orphan_tombstone") for offset in (3, 6, 8)],
)
example(
    "record_key_audit",
    topic_records=[
        record(offset, event(1, 1), key, partition=offset // 2)
        for offset, key in enumerate([None, b'{"id":"1"}', b'{"id":2}', b'{"id":1}'])
    ],
    gives=[
        (CUSTOMERS, 0, 0, 1, None, 0, "null_key"),
        (CUSTOMERS, 0, 1, 1, None, 0, "unreadable_key"),
        (CUSTOMERS, 1, 2, 1, 2, 0, "wrong_key"),
        (CUSTOMERS, 1, 3, 1, 1, 0, "stray_partition"),
    ],
)
example(
    "out_of_order_events",
    topic_records=topic(
        event(1, 1),
        event(1, 5, minute=2),
        event(1, 5),
        event(1, 1),
        event(1, 3, minute=3),
        event(2, 2),
    ),
    gives=[
        (CUSTOMERS, 0, 3, 1, 1, 5, True, 120_000),
        (CUSTOMERS, 0, 4, 1, 3, 5, False, -60_000),
    ],
)
example(
    "change_sequence_audit",
    bronze_history=history(
        *(
            event(1, 1),
            event(1, 2, "c", updated_at=1),
            event(1, 3, "d", updated_at=2),
            event(1, 4, "d"),
        ),
        *(
            event(2, 1, "r"),
            event(2, 2, "c"),
            event(2, 2, "r", updated_at=1),
            event(2, 3, "d"),
        ),
    ),
    gives=[
        (1, 1, "u", None, None, "change_of_absent_row"),
        (1, 2, "c", 1, "u", "insert_of_live_row"),
        (1, 3, "d", 2, "c", "before_mismatch"),
        (1, 4, "d", 3, "d", "change_of_absent_row"),
    ],
)
example(
    "schema_drift_report",
    bronze_history=[
        bronze_row(event(1, lsn)) | {"after_json": image}
        for lsn, image in enumerate(
            ['{"a":"7","a":7.5}', '{"a":1,"A":null}', '{"a":"7"}', "{}", "[1]", None]
        )
    ],
    gives=[
        ("a", "number", 2, 0, 1, 0.5),
        ("A", "null", 1, 1, 1, 0.25),
        ("a", "string", 1, 2, 2, 0.25),
    ],
)
example(
    "bronze_quality_tests",
    bronze_history=[
        *[{}] * 2,
        bronze_row(event(1, 1), minute_to_epoch_ms(0))
        | {"ts_us": minute_to_epoch_ms(0) * 1000 + 999},
        bronze_row(event(1, "2", "D"), -1) | {"ts_us": -1},
        bronze_row(event(1, 3)) | {"after_json": None},
    ],
    gives=[
        (name, failed_count, 5, failed_count == 0)
        for name, failed_count in dict(
            all_null=2, null_id=2, unknown_op=3, missing_image=1, missing_lsn=3
        ).items()
    ]
    + [
        ("times_disagree", 0, 5, True),
        ("negative_lag", 1, 5, False),
        ("repeated_row", 1, 5, False),
    ],
)
example(
    "change_volume_rollup",
    bronze_history=[
        {},
        *[bronze_row(event(1, 1, é=1), minute_to_epoch_ms(0))] * 2,
        bronze_row(event(1, 2, "d"), minute_to_epoch_ms(DAY) - 1),
    ],
    gives=[
        ("day_op", MARCH_9, "u", 2, 1, 30),
        ("day_op", MARCH_9, "d", 1, 1, 8),
        ("day_op", None, None, 1, 0, 0),
        ("day", MARCH_9, None, 3, 1, 38),
        ("day", None, None, 1, 0, 0),
        ("total", None, None, 4, 1, 38),
    ],
)
example(
    "capture_lag_percentiles",
    bronze_history=[
        *(
            bronze_row(event(1, lag), minute_to_epoch_ms(0) + lag)
            for lag in range(-1, 19)
        ),
        *(
            bronze_row(event(1, 0), minute_to_epoch_ms(9)),
            bronze_row(event(2, 0, "r"), minute_to_epoch_ms(9)),
        ),
    ],
    gives=[(at(0), 20, 1, 8, 17, 18, 18)],
)
example(
    "change_volume_spikes",
    topic_records=[
        record(20 * hour + index, None, minute=hour * HOUR)
        for hour, count in enumerate([3] * 24 + [9, 10, 0, 1])
        for index in range(count)
    ],
    gives=[(CUSTOMERS, at(hour * HOUR), 3, None, "warming_up") for hour in range(24)]
    + [
        (CUSTOMERS, at(hour * HOUR), count, 3, flag)
        for hour, count, flag in [
            (24, 9, "normal"),
            (25, 10, "spike"),
            (26, 0, "drop"),
            (27, 1, "normal"),
        ]
    ],
)
example(
    "consumer_group_lag",
    topic_records=[
        *topic(None, None, None),
        record(9, None, minute=144 * HOUR + 2),
        record(0, None, partition=1),
    ],
    consumer_offsets=[
        commit("g", 0, 9),
        commit("g", 0, 0, 1),
        commit("g", 0, 1, 1),
        commit("g", 0, 4, name="gone"),
    ],
    gives=[
        ("g", CUSTOMERS, 0, 1, 10, 3, at(1), 1),
        ("g", CUSTOMERS, 1, None, 1, 1, at(0), 1),
    ]
    + [("g", "gone", 0, 4, None, 0, None, 0)],
)
example(
    "consumer_consistent_cut",
    topic_records=topic(
        *(
            make_tx_event(tx_id, lsn)
            for tx_id, lsn in [(1, 1), (2, 2), (3, 3), (2, 4), (3, 5), (1, 1)]
        )
    ),
    consumer_offsets=[
        commit("torn", 0, 4),
        commit("whole", 0, 5),
        commit("idle", 1, 9),
        commit("lost", 0, 9, name="gone"),
    ],
    gives=[
        ("torn", 1, 1, 3, 1, 1),
        ("whole", 5, 5, 0, 0, 0),
        ("idle", None, 0, 0, 5, 0),
        ("lost", None, 0, 0, 0, 0),
    ],
)
example(
    "connector_availability_daily",
    health_probes=[
        *[probe(1, UP)] * 2,
        probe(2, UP, minute=1, codes=(None, 200)),
        probe(0, UP, minute=DAY),
    ],
    gives=[
        ("sales-main", MARCH_9, 2, 1, 1, 0.5, 1),
        ("sales-main", MARCH_10, 1, 1, 0, 1, 1),
    ],
)
example(
    "service_outages_by_cluster",
    connectors=[
        connector("a", cluster="east"),
        connector("b", cluster="east"),
        connector("c"),
    ],
    health_probes=[
        probe(probe_id, None, name, codes=(code, None))
        for probe_id, (name, code) in enumerate(
            [("a", None), ("c", 200), ("b", 599), ("a", 399), ("a", 400), ("x", 200)]
        )
    ],
    gives=[("east", 0, at(0), at(3), 2, 1, 2), ("east", 4, at(4), None, 1, 0, 1)],
)
example(
    "connector_latest_status",
    connectors=[connector("a", cluster="east"), connector("idle")],
    health_probes=[
        probe(1, UP, "a"),
        probe(2, DOWN, "a", minute=1),
        probe(0, UP, "A"),
        probe(361, UP, "b"),
    ],
    gives=[
        ("a", True, "east", 2, at(1), at(1), "failing"),
        ("A", False, None, 0, at(0), at(0), "stale"),
        ("b", False, None, 361, at(361), at(361), "healthy"),
        ("idle", True, None, None, None, None, "never_probed"),
    ],
)
example(
    "task_failure_causes",
    health_probes=[
        *[
            probe(
                1,
                status(
                    "RUNNING",
                    "FAILED",
                    "FAILED",
                    trace="Wrap: x\nCaused by: Mid\nCaused by:  Root : y",
                ),
            )
        ]
        * 2,
        probe(
            2,
            status("RUNNING", "FAILED", "failed", trace="Root\n Caused by: Indented"),
            "other",
        ),
        probe(3, status("RUNNING", "FAILED", trace=7), codes=(None, 500)),
    ],
    gives=[("Root", 3, 2, at(1), at(2)), ("unknown", 1, 1, at(3), at(3))],
)
example(
    "outage_change_backlog",
    health_probes=[
        probe(1, DOWN),
        probe(2, None),
        probe(3, UP),
        probe(9, DOWN),
        probe(10, UP, "other"),
    ],
    bronze_history=[
        *(
            bronze_row(event(1, 1, minute=1), minute_to_epoch_ms(capture_minute))
            for capture_minute in (3, 4)
        ),
        *history(event(1, 2, minute=2), event(2, 3, minute=3), event(3, 4, "r", 2)),
    ],
    gives=[(1, at(1), at(3), 2, 1, 180_000), (9, at(9), None, 0, 0, None)],
)
example(
    "capture_stall_detection",
    bronze_history=[
        bronze_row(
            event(1, commit_minute, minute=commit_minute),
            minute_to_epoch_ms(capture_minute),
        )
        for commit_minute, capture_minute in [
            (0, 7),
            (0, 99),
            (2, 9),
            (10, 15),
            (20, 27),
            (30, 36),
        ]
    ],
    health_probes=[
        *[probe(5, UP)] * 2,
        probe(7, DOWN),
        probe(25, UP),
        probe(27, DOWN),
        probe(35, DOWN, "other"),
    ],
    gives=[
        (at(5), at(9), 2, 2, at(7), "detected"),
        (at(25), at(27), 1, 1, None, "missed"),
        (at(35), at(36), 1, 0, None, "unprobed"),
    ],
)
LATE_AND_DUPLICATE_RECORDS = topic(
    *(
        event(1, 5, "d"),
        event(2, 7, segment="b", status="active", balance_cents=4),
        event(1, 4),
    ),
    *(event(2, 6, segment="stale"), event(1, 5, "d", minute=9), b"{}", b"{}"),
)
LATEST_IMAGE_JSON = '{"id":2,"segment":"b","status":"active","balance_cents":4}'
example(
    "replica_upsert_stream",
    topic_records=LATE_AND_DUPLICATE_RECORDS,
    gives=[(CUSTOMERS, 2, 7, "u", LATEST_IMAGE_JSON)],
)
example(
    "dedupe_events_stream",
    topic_records=LATE_AND_DUPLICATE_RECORDS,
    gives=[
        (CUSTOMERS, 1, 5, "d", '{"id":1}', None),
        (CUSTOMERS, 1, 4, "u", None, '{"id":1}'),
        (CUSTOMERS, 2, 7, "u", None, LATEST_IMAGE_JSON),
        (CUSTOMERS, 2, 6, "u", None, '{"id":2,"segment":"stale"}'),
        *[(CUSTOMERS, None, None, None, None, None)] * 2,
    ],
)
example(
    "segment_balances_stream",
    topic_records=LATE_AND_DUPLICATE_RECORDS,
    customers_old=[
        {"id": 1, "segment": "a", "balance_cents": 9},
        {"id": 2, "segment": "a"},
        {"id": 3},
    ],
    gives=[("b", 1, 1, 4), (None, 1, 0, 0)],
)
example(
    "change_counts_stream",
    topic_records=topic(
        event(1, 1, "c", 4), event(1, 2, "d", 5), b"{}", event(1, 1, "c", 4), b"{", None
    ),
    gives=[(CUSTOMERS, at(0), 3, 0, 2, 0, 0, 1), (CUSTOMERS, at(5), 1, 0, 0, 0, 1, 0)],
)
example(
    "reject_rate_stream",
    topic_records=[*topic(b"{", b"{", b"{}", None), record(9, b"", minute=15)],
    gives=[
        (CUSTOMERS, at(-45), 3, 2, 2 / 3, False),
        (CUSTOMERS, at(15), 1, 1, 1, False),
    ]
    + [(CUSTOMERS, at(start), 4, 3, 0.75, True) for start in (-30, -15, 0)],
)
example(
    "topic_silence_stream",
    topic_records=[
        *(record(minute, None, minute=minute) for minute in (0, 30, 61)),
        record(0, None, topic=ORDERS),
    ],
    gives=[(CUSTOMERS, at(30), at(61), 1860), (ORDERS, at(0), None, 3660)],
)
example(
    "orders_after_customer_change_stream",
    topic_records=topic(
        None, None, *[event(1, 1, status="b") | {"before": {"status": "a"}}] * 2
    )
    + topic(
        *(event(minute, 9, "c", minute, customer_id=1) for minute in (0, -1, 61, 60)),
        name=ORDERS,
    ),
    gives=[
        (1, minute_to_epoch_ms(0), "b", 0, minute_to_epoch_ms(0)),
        (1, minute_to_epoch_ms(0), "b", 60, minute_to_epoch_ms(60)),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently to save time, and return a future of each plan's output rows."""

    def run_example(plan, data_dir):
        for table, rows in EXAMPLES[plan][0].items():
            write_stream_file(data_dir / f"{table}.parquet", rows, SCHEMAS[table])
        return all_plans()[plan](spark, str(data_dir)).toArrow().to_pylist()

    selected_plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            plan: pool.submit(run_example, plan, tmp_path_factory.mktemp("example"))
            for plan in selected_plans
        }


@pytest.mark.parametrize("plan", EXAMPLES)
def test_plan_returns_expected_rows(results, plan):
    assert Counter(tuple(row.values()) for row in results[plan].result()) == Counter(
        EXAMPLES[plan][1]
    )
