import os
import re
from pathlib import Path

import pytest

from gleanery import settings
from gleanery.session import build_session
from tests.odd_tables import EdgeCaseTables, write_tables

# Force small test tables through the large-table code paths, in a time zone far from UTC.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES.name: "0",
    settings.HOT_KEY_ROWS.name: "10",
    settings.MIN_SLICE_ROWS.name: "3",
    settings.WHOLE_FILE_BYTES.name: "600",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gleanery-tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_SCALE_CONF)


@pytest.fixture(params=["small", "as_if_huge"])
def either_size(request, configure):
    """Parametrize a test over the small-table and large-table code paths."""
    configure(LARGE_SCALE_CONF if request.param == "as_if_huge" else {})


@pytest.fixture
def moved_rows(spark, monkeypatch):
    """Record the row count of each 'Broadcast' and 'Shuffle' stage in the plans that a test checkpoints."""
    row_counts = {"Broadcast": [], "Shuffle": []}
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_record(df):
        checkpointed_df = original_checkpoint(df)
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for stage_type, count in re.findall(
            r"(Broadcast|Shuffle)QueryStage .*rowCount=([^)]+)", plan
        ):
            row_counts[stage_type].append(float(count))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record)
    return row_counts


@pytest.fixture(scope="session")
def typical_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseTables(2).tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
