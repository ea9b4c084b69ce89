import os
from pathlib import Path

import pytest

from tests.shops import make_edge_case_shop
from tests.support import write_export
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Export the dataset from :func:`tests.shops.make_edge_case_shop` and return its path."""
    return write_export(tmp_path_factory.mktemp("awkward"), make_edge_case_shop())


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of a test."""
    original_settings = {}

    def apply(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins so that small inputs execute like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
