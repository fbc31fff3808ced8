import os

import pytest
from pyspark.sql import SparkSession

from hourcast.models.bundle import Bundle
from hourcast.models.catalog import LIVE_MODEL, ModelCatalog
from hourcast.models.registry import ModelRegistry
from hourcast.plans.publishing import load_or_fit_transform
from hourcast.runtime import SESSION_SETTINGS
from hourcast.sources.tables import read_pickups
from tests.support.awkward import write_edge_case_tables
from tests.support.comparing import SqlTables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="run the whole-query tests on this folder under TEST_DATA_DIR; 'awkward' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables") or ["sf0.001", "awkward"]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    # Allow one retry per task, since tasks are also retried on a cluster.
    session = (
        SparkSession.builder.master("local[*,2]")
        .appName("hourcast-tests")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Denver")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return SqlTables(str(data_dir))


@pytest.fixture(scope="session")
def tables(request, data_root, awkward):
    return (
        awkward
        if request.param == "awkward"
        else SqlTables(os.path.join(data_root, request.param))
    )


@pytest.fixture
def folder(tmp_path):
    """Return an output folder path that requires URI escaping."""
    return str(tmp_path / "job output")


@pytest.fixture(scope="session")
def pickups(spark, awkward):
    return read_pickups(spark, awkward.folder)


@pytest.fixture(scope="session")
def catalog(spark, awkward):
    return ModelCatalog.read(spark, awkward.folder)


@pytest.fixture(scope="session")
def bundle(spark, awkward, catalog):
    return Bundle(catalog.load(), load_or_fit_transform(spark, awkward.folder))


@pytest.fixture
def registry(spark, bundle, tmp_path):
    """Return a new registry with the live model as its only version."""
    model_registry = ModelRegistry(spark, str(tmp_path / "model registry"))
    model_registry.publish(bundle, LIVE_MODEL)
    return model_registry
