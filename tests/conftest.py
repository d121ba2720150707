import os
from pathlib import Path

import pytest

from rowtide.session import build_session
from rowtide.streaming.runner import Checkpoint
from tests.builders import LARGE_DATA_CONF, session_settings
from tests.odd_tables import write_edge_case_tables

# Tests run many small, distinct queries, which are fastest with only the C1 JIT compiler enabled.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "2",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "2",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 sample tables."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), rows=900)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def checkpoint(tmp_path):
    return Checkpoint(f"{tmp_path}/checkpoint", drain=True)


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record the DataFrames that are checkpointed during the test."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))

    def record_and_checkpoint(df, original_checkpoint=df_class.checkpoint):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_and_checkpoint)
    return checkpointed_dfs
