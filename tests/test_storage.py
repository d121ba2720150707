"""Table writes are atomic, and a running job deletes only files it wrote."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from rowtide.operators.skew import last_per_key
from rowtide.storage.folders import BatchFolder, replace_partitions
from rowtide.storage.journal import Journal
from rowtide.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_checkpoint_root,
    short_lived_checkpoints,
)
from rowtide.storage.tables import SEGMENTS_PER_GENERATION, VersionedTable
from tests.builders import bag, collect_sorted_column, session_settings


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('halfway')) AS id")
        )
    assert collect_sorted_column(VersionedTable(spark, table.path).read(), "id") == [
        0,
        1,
    ]


def test_failed_validation_prevents_commit(spark, table):
    def fail_validation(df):
        raise RuntimeError(f"{df.count()} rows")

    with pytest.raises(RuntimeError, match="3 rows"):
        table.replace(spark.range(3), check=fail_validation)
    assert not table.exists()


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 5 AS id"))
    assert (
        collect_sorted_column(snapshot_df, "id"),
        collect_sorted_column(table.read(), "id"),
    ) == ([0, 1], [5, 6])


def test_upserts_are_compacted(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), fold=lambda df: last_per_key(df, ["id"], ["step"])
    )
    for step in range(SEGMENTS_PER_GENERATION + 1):
        table.append(spark.sql(f"SELECT {step % 3} AS id, {step} AS step"))
    table.discard_own_superseded()
    assert len(list(tmp_path.glob("segment-*"))) == 2
    assert collect_sorted_column(table.read(), "step") == [
        SEGMENTS_PER_GENERATION - offset for offset in (2, 1, 0)
    ]


def test_compaction_writes_files_with_disjoint_key_ranges(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), sorted_by="id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for step in range(SEGMENTS_PER_GENERATION):
            table.append(spark.range(step, 400, SEGMENTS_PER_GENERATION))
    ids_per_file = sorted(
        collect_sorted_column(spark.read.parquet(path), "id")
        for path in table.read().inputFiles()
    )
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == list(range(400))


def test_only_written_partitions_are_replaced(spark, table):
    table.replace_partitions(
        spark.sql("FROM VALUES (1, 'a'), (2, '07'), (3, NULL) AS t(id, part) SELECT *"),
        "part",
    )
    table.replace_partitions(spark.sql("SELECT 4 AS id, 'a' AS part"), "part")
    assert bag(table.read()) == {(4, "a"): 1, (2, "07"): 1, (3, None): 1}


def test_replace_partitions_rejects_mismatched_partitioning(spark, table):
    table.append(spark.sql("SELECT 1 AS id, 'a' AS part"))
    with pytest.raises(ValueError, match="not laid out by part"):
        table.replace_partitions(table.read(), "part")


def test_superseded_files_from_previous_run_are_listed_but_not_deleted(spark, table):
    table.replace(spark.range(1))
    reopened_table = VersionedTable(spark, table.path)
    reopened_table.replace(spark.range(2))
    reopened_table.discard_own_superseded()
    assert [
        spark.read.parquet(folder).count()
        for folder in reopened_table.superseded_folders()
    ] == [1]


def test_second_concurrent_journal_writer_fails(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    for number in range(11):
        first_writer.add({"number": number})
    with pytest.raises(FileExistsError):
        second_writer.add({"number": -1})
    assert (len(second_writer), second_writer.newest()) == (11, {"number": 10})


def test_materialize_checkpoints_to_shared_directory(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5


def test_short_lived_checkpoints_are_deleted_on_exit(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    long_lived_df = materialize(spark.range(2))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    with short_lived_checkpoints():
        short_lived_df = materialize(long_lived_df.union(long_lived_df))
        assert short_lived_df.count() == 4
    assert set(shared_dir.glob("*/rdd-*")) <= existing_checkpoints
    assert long_lived_df.count() == 2


def test_plain_parquet_readers_see_replaced_partitions_once(spark, tmp_path):
    replace_partitions(
        spark.sql("FROM VALUES (1, 'a'), (2, 'b') AS t(id, part) SELECT *"),
        str(tmp_path),
        "part",
    )
    replace_partitions(
        spark.sql("FROM VALUES (3, 'a'), (4, 'c') AS t(id, part) SELECT *"),
        str(tmp_path),
        "part",
    )
    assert bag(spark.read.parquet(str(tmp_path))) == {
        (3, "a"): 1,
        (2, "b"): 1,
        (4, "c"): 1,
    }
    assert pq.read_table(tmp_path).num_rows == 3


def test_plain_parquet_readers_see_each_batch_once(spark, tmp_path):
    for batch_id in sorted([*range(10)] * 2):
        batch_df = spark.sql(f"SELECT {batch_id} AS id, {batch_id % 2} AS part")
        BatchFolder(spark, str(tmp_path), "part").append(batch_df, batch_id)
    assert collect_sorted_column(spark.read.parquet(str(tmp_path)), "id") == list(
        range(10)
    )
    assert pq.read_table(tmp_path).num_rows == 10
    assert collect_sorted_column(
        BatchFolder(spark, str(tmp_path), "part").read([1, 7]), "id"
    ) == [1, 3, 5, 7, 9]


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_root(cluster_session)
