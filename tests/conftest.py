import os
from pathlib import Path

import pytest

from firmscope.session import start_session
from firmscope.sources.warehouse import Warehouse
from tests import made_up
from tests.landed import as_table_rows, faulty_landing
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        # Allow two attempts per task so that tests can simulate task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Use a large UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Path to a registry dataset of about 10,000 establishments."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def larger(data_root) -> str:
    """Path to a registry dataset of about 100,000 establishments."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Path to a small, mostly dirty dataset, skewed so that one company has a third of the rows."""
    tables = made_up.generate_dirty_registry() | {
        "arquivos": as_table_rows(faulty_landing())
    }
    return write_tables(tmp_path_factory.mktemp("messy"), tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a registry dataset with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def nine_sites(tmp_path_factory) -> str:
    """Path to a registry dataset small enough to verify by hand."""
    return write_tables(tmp_path_factory.mktemp("nine_sites"), made_up.SAMPLE_REGISTRY)


@pytest.fixture
def folder(request) -> str:
    """Resolve the registry fixture named by the test's indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
