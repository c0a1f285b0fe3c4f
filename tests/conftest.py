"""Shared fixtures for the Spark session and test datasets."""

import os
import shutil

import pytest

from balcao.plans.refresh import Refresh
from balcao.session import session_builder
from balcao.storage.namespace import Namespace
from tests.awkward import write_edge_case_exports
from tests.plan_guard import ExecutedPlans
from tests.support import settings, write_exports


def sample(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def executed_plans(tmp_path_factory):
    return ExecutedPlans(tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory, executed_plans):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("balcao-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        # Jobs on tiny inputs finish too quickly to benefit from the optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config(map=executed_plans.settings)
        # Results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample():
    return sample("sf0.001")


@pytest.fixture(scope="session")
def medium_sample():
    return sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return sample("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_exports(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def published(spark, awkward, tmp_path_factory):
    """Run a full refresh of the edge-case exports. Tests that write must use ``published_copy`` instead."""
    namespace = Namespace(spark, str(tmp_path_factory.mktemp("published")))
    Refresh(namespace, awkward).run()
    return namespace


@pytest.fixture
def published_copy(spark, published, tmp_path):
    return Namespace(
        spark,
        str(
            shutil.copytree(
                published.location.removeprefix("file:"), tmp_path / "copy.db"
            )
        ),
    )


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, str(tmp_path / "tables"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large inputs do."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        },
    ):
        yield
