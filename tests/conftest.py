import os

import pytest

from purser.operators import joins, neighbours, ordering, quantiles
from purser.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory):
    """Write the small tables with edge-case rows added, each shuffled and split across several files."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small_tables, folder)
    return str(folder)


@pytest.fixture
def large_table_methods(monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(quantiles, "MAX_BUFFERED_VALUES", 0)
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 4)
    monkeypatch.setattr(neighbours, "CELL_POINTS", 32)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 20)


@pytest.fixture(params=["small", "large"])
def either_method(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("large_table_methods")
