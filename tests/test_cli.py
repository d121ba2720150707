"""End-to-end tests that chain CLI commands. All records, including the malformed ones, are synthetic."""

import json

import pytest

from rowtide.cli import main
from rowtide.jobs.sales import SalesTables
from rowtide.plans import all_plans
from rowtide.sources.bronze import read_bronze
from rowtide.streaming.alerts import HealthAlerts
from rowtide.streaming.replica import Replica
from tests.builders import (
    CONNECTORS_SCHEMA,
    CUSTOMERS_SCHEMA,
    WAL_CHANGES_SCHEMA,
    PROBES_SCHEMA,
    bag,
    collect_sorted_column,
    compact,
    write_stream_file,
    event,
    log_entry,
    probe,
    record,
    session_settings,
    status,
)


@pytest.fixture
def rowtide(spark, tmp_path):
    """Yield a function that runs a CLI command, expanding ~ to the test's temporary directory."""
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield lambda command: main(
            [arg.replace("~", str(tmp_path)) for arg in command.split()]
        )


def test_capture_ingest_restore_and_replicate(spark, rowtide, tmp_path):
    write_stream_file(tmp_path / "export", [{"id": 1}, {"id": 2}], CUSTOMERS_SCHEMA)
    write_stream_file(
        tmp_path / "log",
        [log_entry(10, "delete", {"id": 1}), log_entry(70, "insert", new={"id": 3})],
        WAL_CHANGES_SCHEMA,
    )
    rowtide(
        """capture --database sales --include public.customers --topic-prefix sales --taken-at 2025-03-09
        --export public.customers=~/export --log ~/log --target ~/topic --progress ~/captured"""
    )
    rowtide(
        "ingest --source ~/topic --output ~/bronze --partition-by ingest_hour --checkpoint ~/ingested --drain"
    )
    rowtide("restore --bronze ~/bronze --moment 2025-03-09T00:01 --output ~/restored")
    rowtide(
        "replicate --source ~/topic --output ~/replica --checkpoint ~/replicated --drain"
    )
    assert collect_sorted_column(spark.read.parquet(f"{tmp_path}/restored"), "id") == [
        2
    ]
    assert collect_sorted_column(
        Replica(spark, f"{tmp_path}/replica").read(), "id"
    ) == [2, 3]


def test_relay_output_loads_into_warehouse(spark, rowtide, tmp_path):
    settings = {"connector": "main", "db_name": "sales", "topic_prefix": "sales"}
    write_stream_file(
        tmp_path / "connectors",
        [settings | {"table_include_list": "public.customers,public.orders"}],
        CONNECTORS_SCHEMA,
    )
    write_stream_file(tmp_path / "export", [{"id": 1}, {"id": 2}], CUSTOMERS_SCHEMA)
    write_stream_file(
        tmp_path / "log", [log_entry(10, "delete", {"id": 1})], WAL_CHANGES_SCHEMA
    )
    rowtide(
        """relay --connectors ~/connectors --log ~/log --export sales.public.customers=~/export
        --empty sales.public.orders --taken-at 2025-03-09 --output ~/relay --checkpoint ~/relayed --drain"""
    )
    rowtide(
        "warehouse --source ~/relay/topics --load 0 --export ~/export --output ~/warehouse"
    )
    assert collect_sorted_column(
        read_bronze(spark, f"{tmp_path}/relay/bronze"), "op"
    ) == ["d", "r", "r"]
    assert collect_sorted_column(
        SalesTables(spark, f"{tmp_path}/warehouse")
        .customers.read()
        .where("NOT deleted"),
        "id",
    ) == [2]


def test_bronze_maintenance_commands(spark, rowtide, tmp_path, capsys):
    double_encoded = json.dumps(compact(event(2, 2))).encode()
    write_stream_file(
        tmp_path / "topic",
        [record(0, event(1, 1, name="x")), record(1, event(1, 1, name="x"))],
    )
    write_stream_file(tmp_path / "topic", [record(2, double_encoded)])
    rowtide(
        "ingest --source ~/topic --source-option maxFilesPerTrigger=1 --output ~/bronze --checkpoint ~/c --drain"
    )
    assert (tmp_path / "c/bronze/commits/1").exists()
    write_stream_file(tmp_path / "topic", [record(3, event(1, 3, "d"))])

    rowtide(
        "backfill --source ~/topic --topic sales.public.customers --bronze ~/bronze --output ~/filled"
    )
    assert capsys.readouterr().out == "added 1 events\n"
    rowtide("redrive --quarantine ~/bronze_rejects --output ~/repaired")
    rowtide(
        "compact --bronze ~/bronze --bronze ~/filled --bronze ~/repaired/bronze --output ~/compact"
    )
    assert rowtide("erase --table ~/compact --audit ~/erased") == 1
    assert capsys.readouterr().out.startswith(f"{tmp_path}/compact/segment-")
    rowtide("trim --bronze ~/compact --cutoff 2025-03-01 --output ~/trimmed")
    rowtide("sample --bronze ~/trimmed --share 1 --output ~/sample")
    history = bag(read_bronze(spark, f"{tmp_path}/sample"), "id", "op", "after_json")
    assert history == {
        (1, "u", '{"id":1}'): 1,
        (2, "u", '{"id":2}'): 1,
        (1, "d", None): 1,
    }


def test_archive_unarchive_and_follow(spark, rowtide, tmp_path, capsys):
    write_stream_file(
        tmp_path / "topic",
        [record(0, event(1, 1)), record(1, b"oops"), record(2, None)],
    )
    rowtide(
        "archive --source ~/topic --output ~/archive --checkpoint ~/archived --drain"
    )
    rowtide("unarchive --archive ~/archive --output ~/rebuilt")
    rowtide("follow --source ~/topic --checkpoint ~/followed --drain")
    assert collect_sorted_column(
        read_bronze(spark, f"{tmp_path}/rebuilt/bronze"), "id"
    ) == [1]
    (reject,) = spark.read.parquet(f"{tmp_path}/rebuilt/rejects").collect()
    assert reject.line in (tmp_path / "archive" / reject.file_name).read_text()
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_diff_writes_changes_between_exports_to_bronze(spark, rowtide, tmp_path):
    write_stream_file(
        tmp_path / "old", [{"id": 1}, {"id": 2}, {"id": 3}], CUSTOMERS_SCHEMA
    )
    write_stream_file(
        tmp_path / "new",
        [{"id": 2}, {"id": 3, "notes": ""}, {"id": 4}],
        CUSTOMERS_SCHEMA,
    )
    rowtide(
        "diff --table a.b.c --old ~/old --new ~/new --taken-at 2025-03-09 --lsn 5 --output ~/bronze"
    )
    assert set(bag(read_bronze(spark, f"{tmp_path}/bronze"), "id", "op")) == {
        (1, "d"),
        (3, "u"),
        (4, "c"),
    }


def test_health_commands_report_exit_codes_and_alerts(spark, rowtide, tmp_path):
    second_task_failed = status("RUNNING", "RUNNING", "FAILED")
    probes = [probe(0, None, "a"), probe(1, status("RUNNING", "RUNNING"), "a")]
    write_stream_file(
        tmp_path / "probes",
        [*probes, probe(2, None, "b"), probe(3, second_task_failed, "b")],
        PROBES_SCHEMA,
    )
    commands = ["health --connector a", "health", "ready", "ready --connector unknown"]
    assert [rowtide(f"{command} --probes ~/probes") for command in commands] == [
        0,
        1,
        0,
        1,
    ]
    rowtide("watch --probes ~/probes --output ~/watch --checkpoint ~/watched --drain")
    assert set(
        bag(HealthAlerts(spark, f"{tmp_path}/watch").read(), "probe_id", "alert")
    ) == {(3, "raised")}


def test_plans_are_listed_and_run(spark, rowtide, odd_dir, tmp_path, capsys):
    rowtide("list")
    assert len(capsys.readouterr().out.splitlines()) == len(all_plans())
    rowtide(f"run --plan offset_gaps --data {odd_dir} --output ~/gaps")
    assert "missing_count" in spark.read.parquet(f"{tmp_path}/gaps").columns
    with pytest.raises(SystemExit, match="2"):
        rowtide("run --plan unknown --data ~")
