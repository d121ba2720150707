"""Jobs that modify stored data are idempotent and meet their data retention guarantees."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from rowtide.jobs import maintenance
from rowtide.jobs.merges import MergedTable, VersionedHistory
from rowtide.operators.capture import TableName
from rowtide.operators.corrections import (
    normalize_changes,
    repair_events,
    rollback_changes,
)
from rowtide.operators.events import rejected_records
from rowtide.operators.state import current_rows, reconcile, rows_as_of
from rowtide.schemas import BRONZE_COLUMNS, UNAVAILABLE_VALUE
from rowtide.sources.tables import load_table
from rowtide.storage.folders import IDS_PER_BUCKET
from rowtide.storage.parquet import write_parquet
from rowtide.storage.tables import VersionedTable
from tests.builders import (
    CUSTOMERS_SCHEMA,
    START,
    bag,
    make_bronze_df,
    collect_sorted_column,
    compact,
    corrupt_parquet_files,
    event,
    make_df,
    get_physical_plan,
    make_topic_df,
)

CUTOFF = START + timedelta(days=1)
FAR_FUTURE = START + timedelta(days=9999)


def test_trim_preserves_state_from_cutoff_and_is_idempotent(spark, odd_dir, tmp_path):
    bronze_df = load_table(spark, odd_dir, "bronze_history")
    first_trim = maintenance.trim_bronze(bronze_df, CUTOFF, f"{tmp_path}/once")
    second_trim = maintenance.trim_bronze(first_trim.rows, CUTOFF, f"{tmp_path}/twice")
    assert first_trim.expired > 0
    assert (second_trim.kept, second_trim.expired) == (first_trim.kept, 0)
    for as_of in (CUTOFF, FAR_FUTURE):
        assert bag(rows_as_of(first_trim.rows, as_of)) == bag(
            rows_as_of(bronze_df, as_of)
        )


def test_compaction_that_loses_rows_is_not_committed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        maintenance,
        "drop_resent",
        lambda df: df.where("id = 1").selectExpr("*", "1 AS copies"),
    )
    target = VersionedTable(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="1 rows instead of 2"):
        maintenance.compact_bronze(
            make_bronze_df(spark, event(1, 1), event(2, 2)), target
        )
    assert not target.exists()


def test_backfill_adds_missing_events_once_without_rewriting_files(spark, tmp_path):
    folder = tmp_path / "bronze"
    write_parquet(make_bronze_df(spark, event(1, 1), event(1, 3)), str(folder))
    original_files = {path: path.read_bytes() for path in folder.glob("*.parquet")}
    topic_df = make_topic_df(spark, *(event(1, lsn) for lsn in (2, 2, 3, 4)))
    assert set(
        bag(maintenance.backfill_bronze(str(folder), topic_df), "lsn", "log_offset")
    ) == {(2, 0), (4, 3)}
    assert maintenance.backfill_bronze(str(folder), topic_df).isEmpty()
    assert spark.read.parquet(str(folder)).count() == 4
    assert all(path.read_bytes() == content for path, content in original_files.items())


def replay(spark, folder, **files):
    """Replay an archive of the given files and return the stored bronze and rejects DataFrames."""
    (folder / "archive").mkdir()
    for name, lines in files.items():
        (folder / "archive" / name).write_bytes(
            b"".join(line + b"\n" for line in lines)
        )
    maintenance.replay_archive(
        spark, f"{folder}/archive", f"{folder}/bronze", f"{folder}/rejects"
    )
    return spark.read.parquet(f"{folder}/bronze"), spark.read.parquet(
        f"{folder}/rejects"
    )


def test_replay_parses_archive_once(spark, tmp_path, checkpointed, monkeypatch):
    written_dfs = []

    def capture_and_write(df, folder):
        written_dfs.append(df)
        return write_parquet(df, folder)

    monkeypatch.setattr(maintenance, "write_parquet", capture_and_write)
    replay(spark, tmp_path, a=[b"{}", b""])
    physical_plans = "".join(
        get_physical_plan(df).split("Initial Plan")[-1]
        for df in checkpointed + written_dfs
    )
    assert len(written_dfs) == 2
    # The second file scan only checks for byte order marks.
    assert (
        physical_plans.count("parseJson"),
        physical_plans.count("FileScan text"),
    ) == (1, 2)


def test_replay_keeps_duplicates_and_quarantines_malformed_lines_unchanged(
    spark, tmp_path
):
    # Synthetic lines; all except `valid_line` and the empty object are intentionally corrupted.
    valid_line = compact(event(1, 1)).encode()
    bom_line = "\ufeff".encode() + valid_line
    bronze_df, rejects_df = replay(
        spark,
        tmp_path,
        a=[bom_line, valid_line, b"", b""],
        b=[valid_line + b"\r", b"{}", b"null", b"\xff"],
    )
    assert bag(bronze_df, "id", "op") == {(1, "u"): 2, (None, None): 1}
    assert bag(rejects_df.selectExpr("BINARY(line)", "file_name", "reason")) == {
        (bom_line, "a", "invalid_json"): 1,
        (b"", "a", "invalid_json"): 2,
        (b"null", "b", "invalid_envelope"): 1,
        (b"\xff", "b", "invalid_utf8"): 1,
    }


def test_empty_archive_produces_empty_outputs_with_expected_columns(spark, tmp_path):
    bronze_df, rejects_df = replay(spark, tmp_path)
    assert (bronze_df.columns, rejects_df.columns) == (
        BRONZE_COLUMNS,
        ["line", "file_name", "reason"],
    )
    assert bronze_df.isEmpty() and rejects_df.isEmpty()


def test_redrive_appends_each_repaired_record_once(spark, tmp_path):
    # Synthetic values: one has the wrong encoding, and the other is also truncated.
    rejects_df = rejected_records(
        make_topic_df(
            spark, compact(event(1, 1, name="Zoë")).encode("latin-1"), b'{"\xff'
        )
    )
    bronze, quarantine = (
        VersionedTable(spark, f"{tmp_path}/{name}") for name in ("bronze", "quarantine")
    )
    for _ in range(2):
        maintenance.redrive_rejects(rejects_df, bronze, quarantine)
    assert collect_sorted_column(bronze.read(), "after_json") == [
        '{"id":1,"name":"Zoë"}'
    ]
    assert collect_sorted_column(quarantine.read(), "msg_value") == [b'{"\xff']


def test_erasure_removes_deleted_row_images_from_all_files(spark, tmp_path):
    deleted_row_events = [
        event(1, 1, "c", name="private"),
        event(1, 2, "d", name="private"),
    ]
    recreated_row_events = [event(2, 3, "d"), event(2, 4, "c", name="stays")]
    bronze, audit = (
        VersionedTable(spark, f"{tmp_path}/{name}") for name in ("bronze", "audit")
    )
    bronze.append(
        make_bronze_df(spark, *deleted_row_events, *recreated_row_events).selectExpr(
            "*", "1 AS copies"
        )
    )
    maintenance.erase_deleted(bronze, audit)
    versions = bronze.version, audit.version
    maintenance.erase_deleted(bronze, audit)

    file_contents = str(
        [pq.read_table(path).to_pylist() for path in tmp_path.rglob("*.parquet")]
    )
    assert "private" not in file_contents
    assert "stays" in file_contents
    assert bronze.read().columns == [*BRONZE_COLUMNS, "copies", "erased"]
    assert set(bag(audit.read())) == {(1, 2)}
    assert (bronze.version, audit.version) == versions


def test_erasure_fails_if_previous_run_file_retains_row_image(spark, tmp_path):
    previous_run_table = VersionedTable(spark, f"{tmp_path}/bronze")
    previous_run_table.append(make_bronze_df(spark, event(2, 1, "c", name="stays")))
    previous_run_table.append(make_bronze_df(spark, event(1, 2, "d", name="private")))
    with pytest.raises(maintenance.IncompleteErasureError) as exc_info:
        maintenance.erase_deleted(
            VersionedTable(spark, previous_run_table.path),
            VersionedTable(spark, f"{tmp_path}/audit"),
        )
    assert collect_sorted_column(spark.read.parquet(*exc_info.value.folders), "id") == [
        1
    ]


def test_merge_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    customers = MergedTable(spark, f"{tmp_path}/merged")
    history = VersionedHistory(spark, f"{tmp_path}/history")
    customers.load_export(
        make_df(spark, CUSTOMERS_SCHEMA, [{"id": 1}, {"id": IDS_PER_BUCKET}])
    )
    history.merge_bronze(make_bronze_df(spark, event(1, 10), event(IDS_PER_BUCKET, 11)))
    unaffected_buckets = list(tmp_path.glob("*/*/bucket=1"))
    for folder in unaffected_buckets:
        corrupt_parquet_files(folder)
    customers.merge(make_topic_df(spark, event(1, 5)))
    history.merge_topic(make_topic_df(spark, event(1, 5)))
    assert len(unaffected_buckets) == len(list(tmp_path.glob("*/*/bucket=1"))) == 2


def test_merge_handles_overlapping_and_out_of_order_batches(spark, tmp_path):
    customers = MergedTable(spark, str(tmp_path))
    customers.load_export(
        make_df(
            spark,
            CUSTOMERS_SCHEMA,
            ({"id": key, "status": "exported"} for key in (1, 2, 3)),
        )
    )
    newer_df = make_topic_df(
        spark, event(1, 20, "d"), event(2, 21, status="new"), event(4, 22, "c")
    )
    for batch_df in (
        newer_df,
        make_topic_df(spark, event(1, 10), event(2, 11, status="old")),
        newer_df,
    ):
        customers.merge(batch_df)
    expected = {
        (2, "new", "updated"): 1,
        (3, "exported", "kept"): 1,
        (4, None, "inserted"): 1,
    }
    assert bag(customers.read(), "id", "status", "merge_action") == expected


def test_late_event_splits_existing_version(spark, tmp_path):
    history = VersionedHistory(spark, str(tmp_path))
    history.merge_bronze(make_bronze_df(spark, event(1, 10), event(1, 30), event(2, 5)))
    for _ in range(2):
        history.merge_topic(
            make_topic_df(spark, event(1, 20), event(1, 30), event(1, 40, "d"))
        )
    expected = [
        (1, 10, 20, "bronze"),
        (1, 20, 30, "topic"),
        (1, 30, 40, "bronze"),
        (2, 5, None, "bronze"),
    ]
    assert bag(history.read(), "id", "from_lsn", "to_lsn", "origin") == dict.fromkeys(
        expected, 1
    )


def test_repair_events_remove_all_drift(spark, odd_dir):
    bronze_df, export_df = (
        load_table(spark, odd_dir, name) for name in ("bronze_history", "customers_old")
    )
    repairs_df = repair_events(
        bronze_df, export_df, TableName("sales", "public", "customers"), CUTOFF
    )
    assert not repairs_df.isEmpty()
    assert reconcile(bronze_df.union(repairs_df), export_df, CUTOFF).isEmpty()


def test_normalized_changes_apply_without_conflicts(spark, odd_dir):
    bronze_df = load_table(spark, odd_dir, "bronze_history")
    replica = {}
    for change in normalize_changes(bronze_df).orderBy("lsn").collect():
        assert (change.id in replica) == (change.op != "c")
        assert replica.pop(change.id, None) == change.before_json
        if change.op != "d":
            replica[change.id] = change.after_json
    assert sorted(replica) == collect_sorted_column(current_rows(bronze_df), "id")


def test_rollback_reverts_only_changed_rows(spark):
    initial_events = [event(key, key, "c", name="was") for key in (1, 2, 3)]
    later_changes = [(1, "u", "new"), (2, "d", "was"), (3, "u", "was"), (4, "c", "new")]
    bronze_df = make_bronze_df(
        spark,
        *initial_events,
        *(
            event(key, 10 + key, op, minute=5, name=name)
            for key, op, name in later_changes
        ),
    )
    expected = {
        (1, "u", '{"id":1,"name":"was"}'),
        (2, "c", '{"id":2,"name":"was"}'),
        (4, "d", None),
    }
    assert (
        set(bag(rollback_changes(bronze_df, START), "id", "op", "after_json"))
        == expected
    )


def test_corrections_fill_unavailable_values_from_history_and_flag_incomplete_rows(
    spark,
):
    def make_row_image(notes, name):
        return compact({"id": 1, "notes": notes, "name": name})

    unavailable_notes = {"notes": UNAVAILABLE_VALUE}
    events = [
        event(1, 1, "c", notes='long "é"', name="a"),
        event(1, 2, **unavailable_notes, name="b"),
        event(1, 3) | {"after": {}},
        event(1, 4, minute=5, **unavailable_notes, name="c"),
        event(1, 5, "d", minute=10),
        event(1, 6, "c", minute=15, **unavailable_notes, name="d"),
        event(1, 7, minute=20, notes="new", name="d"),
        event(2, 8, minute=15) | {"before": {"id": 2}, "after": None},
        event(2, 9, "d", minute=20),
    ]
    bronze_df = make_bronze_df(
        spark,
        *(
            {**envelope, "before": envelope["before"] or {"id": 1}}
            for envelope in events
        ),
    )
    image_a, image_b, image_c = (make_row_image('long "é"', name) for name in "abc")
    incomplete_image = make_row_image(UNAVAILABLE_VALUE, "d")
    latest_image = make_row_image("new", "d")
    assert sorted(bag(normalize_changes(bronze_df))) == [
        (1, 1, "c", None, image_a, True),
        (1, 2, "u", image_a, image_b, True),
        (1, 4, "u", image_b, image_c, True),
        (1, 5, "d", image_c, None, True),
        (1, 6, "c", None, incomplete_image, False),
        (1, 7, "u", incomplete_image, latest_image, False),
        (2, 8, "c", None, None, False),
        (2, 9, "d", None, None, False),
    ]
    assert set(bag(rollback_changes(bronze_df, START))) == {
        (1, "u", latest_image, image_b, True)
    }
    unrestorable = {
        (1, "u", latest_image, incomplete_image, False),
        (2, "c", None, None, False),
    }
    assert (
        set(bag(rollback_changes(bronze_df, START + timedelta(minutes=15))))
        == unrestorable
    )


def test_source_delete_right_after_stale_change_supersedes_repair(spark):
    delete_minute = 2 * 24 * 60
    bronze_df = make_bronze_df(
        spark,
        event(1, 10, status="stale"),
        event(1, 11, "d", delete_minute),
        event(2, 0, "d", delete_minute),
    )
    export_df = make_df(
        spark, CUSTOMERS_SCHEMA, [{"id": 1, "status": "right"}, {"id": 2}]
    )
    repaired_df = bronze_df.union(
        repair_events(
            bronze_df, export_df, TableName("sales", "public", "customers"), CUTOFF
        )
    )
    assert current_rows(repaired_df).isEmpty()
    assert reconcile(repaired_df, export_df, CUTOFF).isEmpty()
