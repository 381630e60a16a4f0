"""Shared fixtures for the Spark session and the sample data directories."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from tests.built_tables import write_tables
from wardlens.cluster import build_session
from wardlens.models.search import build_param_grid
from wardlens.plans.study import FULL_SEARCHES
from wardlens.queries import training


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wardlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Parametrize over the small dataset and, if available, its variant with extra nulls and duplicates."""
    return _sample_dir(data_root, request.param)


@pytest.fixture(scope="session")
def built_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("built"))


@pytest.fixture(scope="session", params=["sf0.01", "odd", "built"])
def any_dir(request, data_root, built_dir) -> str:
    """Parametrize over each ``data_dir`` dataset and the synthetic tables."""
    return (
        built_dir if request.param == "built" else _sample_dir(data_root, request.param)
    )


@pytest.fixture
def small_trees(monkeypatch) -> None:
    """Limit each tree model's grid to two small candidates, to test how queries use a hyperparameter search."""
    spaces = {
        "forest": {"numTrees": [20], "maxDepth": [1, 5]},
        "boosted": {"maxIter": [6], "maxDepth": [1, 3]},
    }
    searches = {
        name: replace(FULL_SEARCHES[name], candidates=build_param_grid(space))
        for name, space in spaces.items()
    }
    monkeypatch.setattr(training, "FULL_SEARCHES", FULL_SEARCHES | searches)


def _sample_dir(data_root: Path, name: str) -> str:
    if name == "odd" and not (data_root / name).exists():
        pytest.skip("This data folder has no odd copy.")
    return str(data_root / name)
