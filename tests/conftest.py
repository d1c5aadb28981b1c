import os
from pathlib import Path

import pytest

from shelfrank.operators.skew import HOT_KEY_ROWS_CONF
from shelfrank.runtime import build_session
from tests.shops import awkward_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny jobs, so favor fast JIT compilation over optimized code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.buffer.pageSize": "1m",
        # Use neither UTC nor the shop's time zone: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture
def shop_with(spark, tmp_path):
    """Provide a function that writes rows as source tables and returns their directory. Repeated calls append files."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Provide a function that sets Spark config values for one test. The keys are unset on teardown."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_tasks(configure):
    """Lower the hot key threshold to 12 rows so that small tables exercise the skew handling code paths."""
    configure(HOT_KEY_ROWS_CONF, 12)


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list[set[str]]:
    """Record the columns of each DataFrame that is checkpointed (serialized row by row) during the test."""
    df_class, column_sets = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: column_sets.append(set(df.columns)) or checkpoint(df),
    )
    return column_sets
