import os
from pathlib import Path

import pytest

from switchboard.session import CHECKPOINT_SETTING, build_session
from tests import odd_landing
from tests.brute_force.basics import Tables
from tests.samples import DataArea


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR that holds the given tables",
    )
    parser.addoption(
        "--seed", default=1, type=int, help="the seed of the generated landing area"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: across thousands of tiny test jobs, it only competes with tasks for CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def area(tmp_path):
    return DataArea(tmp_path)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["given", "generated"])
def tables(request, tmp_path_factory):
    """Return either the provided test tables or generated tables covering invalid data and edge cases."""
    if request.param == "given":
        return Tables(
            str(
                request.getfixturevalue("data_root")
                / request.config.getoption("--scale")
            )
        )
    generated_area = DataArea(tmp_path_factory.mktemp("generated"))
    odd_landing.populate_landing_area(
        generated_area, request.config.getoption("--seed")
    )
    return Tables(str(generated_area.data))
