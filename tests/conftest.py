import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tests.support.awkward import generate_edge_case_extracts


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test with one that has daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Extracts with every kind of data quality issue, including those that fail a load."""
    return generate_edge_case_extracts(seed=1, loadable=False).write(
        tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def loadable_dir(spark, tmp_path_factory) -> str:
    """Extracts with dirty data that still pass the load's quality checks."""
    return generate_edge_case_extracts(seed=2, loadable=True).write(
        tmp_path_factory.mktemp("loadable")
    )
