import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sinks.warehouse import Warehouse
from tests.support.awkward_tables import write_tables

HANDCRAFTED_DATASETS = ("awkward", "empty")


def _get_data_dir(dataset):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / dataset)


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="run the job tests on this folder of TEST_DATA_DIR, or on 'awkward' or 'empty' tables",
    )
    parser.addoption(
        "--conf", action="append", default=[], help="a Spark setting, as name=value"
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--data", None) or ["awkward"]
        metafunc.parametrize("data_dir", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": tmp_path_factory.mktemp("checkpoints").as_uri(),
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler costs more than it saves on thousands of tiny stages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark_conf |= dict(
        entry.split("=", 1) for entry in request.config.getoption("--conf", [])
    )
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return the directory of input tables for the job tests."""
    if request.param not in HANDCRAFTED_DATASETS:
        return _get_data_dir(request.param)
    folder = tmp_path_factory.mktemp(request.param)
    write_tables(folder, empty=request.param == "empty")
    return str(folder)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
