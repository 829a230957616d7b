import os
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier

from cardsift.ml import binned, forest_imputer
from cardsift.session import build_session
from tests.builders import make_edge_case_tables, write_inputs

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Fail any plan that contains a cross join.
        "spark.sql.crossJoin.enabled": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def every_set_is_large(monkeypatch) -> None:
    """Force multi-block binned training on small datasets, and fail if a booster or imputer falls back to MLlib."""
    monkeypatch.setattr(binned, "_LARGE_SET_ROWS", 0)
    monkeypatch.setattr(binned, "_ROWS_PER_BLOCK", 256)
    monkeypatch.setattr(GBTClassifier, "fit", None)
    monkeypatch.setattr(forest_imputer, "RandomForestClassifier", None)
