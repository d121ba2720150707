from pathlib import Path

from pyspark.sql import functions as F

from rowtide.llm import frames
from rowtide.storage.scratch import get_checkpoint_root


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        frames.bounded_sample(
            spark.range(0, 5000, 1, num_partitions), F.col("id"), 40
        ).collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_saturated_bitmap_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(frames, "SCREEN_WORDS", 1)
    df = spark.createDataFrame([(None,), *((i,) for i in range(300))], "id BIGINT")
    keys_df = spark.createDataFrame(
        [(None,), (0,), *((i,) for i in range(0, 300, 7))], "id INT"
    )
    assert sorted(
        row.id for row in frames.filter_by_keys(df, keys_df, "id").collect()
    ) == list(range(0, 300, 7))
    flagged_rows = frames.flag_by_keys(df, keys_df, "id", "listed").collect()
    assert len(flagged_rows) == 301 and all(
        row.listed == (row.id in range(0, 300, 7)) for row in flagged_rows
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with frames.scratch_tables(spark, "tidied") as write_scratch_table:
        assert write_scratch_table(spark.range(3)).count() == 3
        assert list(Path(get_checkpoint_root(spark)).glob("tidied-*"))
    assert not list(Path(get_checkpoint_root(spark)).glob("tidied-*"))
