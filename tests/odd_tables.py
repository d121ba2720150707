"""Generate a synthetic dataset of mostly edge-case rows, skewed so that one hot key holds a third of them.

The data includes ties on every sort key, nulls in every nullable field, boundary values,
mistyped fields and deliberately corrupted bytes.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.functions.times import HOUR_MS, epoch_micros
from rowtide.schemas import CUSTOMERS_TOPIC, ORDERS_TOPIC, UNAVAILABLE_VALUE
from tests import builders
from tests.builders import START, START_MS, compact

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
HOT_ID = 7
IDS = [*range(-3, 40), 2**40, LONG_MIN, LONG_MAX]
TEXTS = [
    None,
    "",
    " ",
    "Zoë",
    'a "quoted" \\ name',
    "two\nlines\t\x1f",
    "東京 😀",
    "\\u00e9",
    "null",
    "7",
]
MISTYPED_VALUES = [None, "7", 7, 7.5, True, [], [1, None], {}, {"id": 1}, 2**63]
OUT_OF_RANGE_TIMESTAMPS = [None, -1, 4_102_444_800_000, LONG_MIN, LONG_MAX]
STACK_TRACES = [
    None,
    7,
    "",
    ": no name",
    "a.Lost: gone\n\tat b.C",
    "a.Wrap: x\nCaused by:  b.Root : y\r\nCaused by: c.Deep",
]

CORRUPTIONS = [
    lambda data: data[:-1],
    lambda data: data + b" x",
    lambda data: data + b"]",
    lambda data: data + b"\n" + data,
    lambda data: b" \r\n" + data + b"\t",
    lambda data: b"\xef\xbb\xbf" + data,
    lambda data: data.replace(b'"', b"'"),
    lambda data: data.replace(b"}", b",}", 1),
    lambda data: data.replace(b"name", b"na\xe2\x82\xed\xa0\x80me"),
    lambda data: data.decode().encode("latin-1", "replace"),
    lambda data: json.dumps(data.decode()).encode(),
    lambda data: json.dumps(json.loads(data), indent=1).encode(),
    lambda data: b"[" + data + b"]",
    lambda data: b"",
]


def write_edge_case_tables(output_dir: Path, rows: int, seed: int = 0) -> str:
    """Write all tables as Parquet and return the directory path. Large tables have about `rows` rows."""
    generator = _RowGenerator(seed)
    tables = {
        "topic_records": (
            builders.RECORDS_SCHEMA,
            [generator.record(i) for i in range(rows)],
        ),
        "bronze_history": (
            builders.BRONZE_HISTORY_SCHEMA,
            generator.repeating(generator.bronze_row(i) for i in range(rows)),
        ),
        "wal_changes": (
            builders.WAL_CHANGES_SCHEMA,
            generator.repeating(generator.log_entry(i) for i in range(rows // 3)),
        ),
        "health_probes": (
            builders.PROBES_SCHEMA,
            generator.repeating(generator.probe(i) for i in range(rows)),
        ),
        "customers_old": (
            builders.CUSTOMERS_SCHEMA,
            [generator.customer(key) for key in generator.sample(IDS, min(rows, 35))],
        ),
        "customers_new": (
            builders.CUSTOMERS_SCHEMA,
            [generator.customer(key) for key in generator.sample(IDS, min(rows, 35))],
        ),
        "connectors": (
            builders.CONNECTORS_SCHEMA,
            [generator.connector(name) for name in ["sales-main", *"abcxyz"][:rows]],
        ),
        "consumer_offsets": (
            builders.COMMITS_SCHEMA,
            generator.repeating(generator.commit(rows) for _ in range(rows // 50)),
        ),
    }
    for name, (schema, records) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _RowGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(self, default, edge_cases, share=0.06):
        return self.choice(edge_cases) if self.random() < share else default

    def repeating(self, rows):
        rows = list(rows)
        rows += self.sample(rows, len(rows) // 5)
        return self.sample(rows, len(rows))

    def row_id(self):
        return self.mostly(self.choice(IDS), [HOT_ID], share=1 / 3)

    def moment(self):
        """Return a random timestamp around 19 March, on or very near a five-minute boundary."""
        return START + timedelta(
            days=9,
            minutes=5 * self.randrange(600),
            microseconds=self.pick(0, 0, 1, -1, 1500),
        )

    def customer(self, row_id):
        return {
            "id": row_id,
            "full_name": self.choice(TEXTS),
            "email": self.pick(
                None,
                "none",
                "shop@shop.invalid",
                f" {self.pick('u', 'U')}{self.randrange(999)}@x",
            ),
            "country": self.mostly("DE", [None, "de"]),
            "segment": self.mostly("retail", [None, "", "partner"], share=0.3),
            "status": self.pick(None, "active", "active", "Active", "placed", "paid"),
            "balance_cents": self.mostly(
                self.randrange(-50, 50), [None, LONG_MIN, LONG_MAX], share=0.2
            ),
            "tags": self.pick(None, [], [None], ["a", "b"], ["b", "a"]),
            "address": self.pick(
                None,
                {"city": None, "postcode": None},
                {"city": "Ås 😀", "postcode": "007"},
            ),
            "notes": self.pick(UNAVAILABLE_VALUE, self.choice(TEXTS)),
            "updated_at": self.pick(
                None,
                START,
                START - timedelta(days=30_000, microseconds=1),
                self.moment(),
            ),
        }

    def image(self, row_id):
        row = self.customer(row_id)
        row["updated_at"] = row["updated_at"] and epoch_micros(row["updated_at"])
        row |= {
            "customer_id": self.row_id(),
            "total_cents": 250,
            self.pick("a.b", "Status", "x y", ""): 1,
        }
        row_image = {
            name: self.mostly(value, MISTYPED_VALUES, 0.03)
            for name, value in row.items()
            if self.random() < 0.95
        }
        return self.mostly(
            row_image, [None, {}, {"id": row_id}, [row_id], "{}"], share=0.12
        )

    def envelope(self, index):
        row_id = self.row_id()
        op = self.mostly(
            self.pick("r", "c", "c", "u", "u", "u", "d", "d"), [None, "t", "D", ""]
        )
        commit_ms = (
            START_MS
            + self.randrange(0, 72 * HOUR_MS, HOUR_MS // 2)
            + self.pick(0, 0, 1, -1)
        )
        commit_ms += self.pick(0, 0, 9 * 24 * HOUR_MS)
        lsn = self.mostly(
            index // 3 + self.randrange(-6, 6), [2**62, -(2**62)], share=0.01
        )
        source = {
            "lsn": self.mostly(lsn, MISTYPED_VALUES),
            "ts_ms": self.mostly(commit_ms, [*OUT_OF_RANGE_TIMESTAMPS, "soon"]),
        }
        processed_ms = commit_ms + self.randrange(-5, 90)
        return {
            "before": None if op in ("r", "c") else self.image(row_id),
            "after": None if op == "d" and self.random() < 0.9 else self.image(row_id),
            "source": self.mostly(source, [None, "log", []], share=0.03),
            "op": op,
            "ts_ms": self.mostly(processed_ms, OUT_OF_RANGE_TIMESTAMPS),
            "ts_us": self.mostly(processed_ms * 1000 + 999, OUT_OF_RANGE_TIMESTAMPS),
            "ts_ns": self.mostly(
                processed_ms * 1_000_000 + 999_000, OUT_OF_RANGE_TIMESTAMPS
            ),
        }

    def record(self, offset):
        envelope = self.envelope(offset)
        envelope |= self.mostly(
            {},
            [{"op": 7}, {"ts_ms": "7"}, {"ts_us": 7.0}, {"ts_ns": 2**63}],
            share=0.03,
        )
        value = self.pick(
            envelope,
            {"payload": envelope},
            {"schema": {}, "op": 1, "payload": envelope},
        )
        data = compact(
            self.mostly(value, [{}, {"payload": None}, {"payload": {}}], share=0.02)
        ).encode()
        data = self.choice(CORRUPTIONS)(data) if self.random() < 0.15 else data
        key = self.mostly(
            b'{"id":%d}' % self.row_id(),
            [None, b"", b"7", b'{"id":"7"}', b"\xff", b"\xfe"],
            0.15,
        )
        return {
            "msg_key": key,
            "msg_value": self.mostly(data, [None], share=0.12),
            "topic": self.pick(
                CUSTOMERS_TOPIC,
                CUSTOMERS_TOPIC,
                CUSTOMERS_TOPIC,
                ORDERS_TOPIC,
                ORDERS_TOPIC,
                "007",
            ),
            "partition_no": self.pick(0, 0, 1, 2),
            "log_offset": offset,
            "record_ts": self.moment(),
            "ts_type": 0,
        }

    def bronze_row(self, index):
        envelope = self.envelope(index)
        row = {"id": self.mostly(self.row_id(), [None])}
        for name in ("before", "after", "source"):
            text = compact(envelope.pop(name))
            row[f"{name}_json"] = text and self.mostly(
                text, ["", text[:-1], text + "x", f" {text} "], share=0.04
            )
        return self.mostly(row | envelope, [{}], share=0.02)

    def log_entry(self, index):
        kind = self.mostly(
            self.pick("insert", "update", "update", "delete"),
            ["truncate", "Insert"],
            share=0.03,
        )
        row_id = self.row_id()
        before = self.mostly(
            self.customer(row_id), [None, {"id": row_id}, {}], share=0.3
        )
        after = self.mostly(
            self.customer(self.mostly(row_id, [None, *IDS], share=0.2)), [None]
        )
        images = {
            "insert": (None, after),
            "delete": (before, None),
            "truncate": (None, None),
        }.get(kind, (before, after))
        table = self.pick(
            "customers", "customers", "Customers", "orders", f"table_{index % 20}"
        )
        entry = builders.log_entry(
            index, kind, *self.mostly(images, [(before, after)]), table=table
        )
        return entry | {
            "tx_id": index // 2 - self.randrange(3),
            "commit_ts": self.moment(),
        }

    def probe(self, index):
        def pick_state():
            return self.mostly(
                "RUNNING",
                ["FAILED", "FAILED", "PAUSED", "running", "RUNNING ", None, 1],
                0.12,
            )

        tasks = [
            self.mostly(
                {
                    "id": self.pick(0, 1, "2", None),
                    "state": pick_state(),
                    "trace": self.choice(STACK_TRACES),
                },
                [None, 3],
            )
            for _ in range(self.randrange(3))
        ]
        payload = {
            "connector": self.mostly({"state": pick_state()}, MISTYPED_VALUES),
            "tasks": self.mostly(tasks, MISTYPED_VALUES),
        }
        body = compact(payload)
        body = self.mostly(
            body, [None, "", "<html>", body[:-1], body + "}", f"[{body}]"]
        )
        status_codes = [
            self.mostly(200, [None, 0, 399, 400, 599, 600], share=0.15)
            for _ in range(2)
        ]
        connector = self.pick(
            "sales-main", "sales-main", "Sales-Main", "a", "b", "unregistered"
        )
        row = builders.probe(
            index,
            body,
            connector,
            codes=status_codes,
            elapsed_ms=self.pick(None, -1, 0, 30, 9000),
        )
        return row | {"ts": self.moment()}

    def connector(self, name):
        include_list = self.choices(
            ["public.customers", " public.orders ", "", "PUBLIC.TABLE_1", "public.*"],
            k=3,
        )
        values = [
            name,
            self.pick(None, "east", "east", "west"),
            self.mostly("sales", ["Sales"], 0.2),
        ]
        return dict(
            zip(
                builders.CONNECTORS_SCHEMA.names,
                [*values, self.pick("p", "q.r"), ",".join(include_list), "slot"],
            )
        )

    def commit(self, rows):
        group_and_topic = [
            self.pick("bronze-writer", "other"),
            self.pick(CUSTOMERS_TOPIC, ORDERS_TOPIC, "gone"),
        ]
        position = [
            self.randrange(4),
            self.randrange(-1, rows + 50),
            START + timedelta(hours=self.randrange(2)),
        ]
        return dict(zip(builders.COMMITS_SCHEMA.names, [*group_and_topic, *position]))
