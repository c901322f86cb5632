import os

import pytest

from shelfwork.session import build_session
from tests import odd_tables
from tests.support import write_tables

# Tests run many tiny queries, for which the optimizing JIT compiler costs more than it saves.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def get_generated_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Generated tables at a scale factor large enough to exercise every job."""
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def dirty_dir():
    """Generated tables with nulls and duplicates throughout."""
    if not os.path.isdir(path := get_generated_data_dir("odd")):
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return path


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small hand-written tables of schema-valid edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(params=os.environ.get("TEST_TABLES", "sample_dir odd_dir").split())
def data_dir(request):
    """Parametrize over the datasets listed in TEST_TABLES: sample_dir, odd_dir or dirty_dir."""
    return request.getfixturevalue(request.param)
