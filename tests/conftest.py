import os
from functools import partial

import pytest

from musterline.operators import ordered, rows, throttle
from musterline.sources import scratch
from tests.support.awkward import generate_edge_case_tables
from tests.support.session import create_local_session
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the exported sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture
def hot_groups(spark, monkeypatch):
    """Treat groups of more than three rows as skewed, and disable AQE partition coalescing."""
    monkeypatch.setattr(ordered, "split_hot", partial(ordered.split_above, limit=3))
    monkeypatch.setattr(throttle, "MAX_FOLDED_ROWS", 3)
    monkeypatch.setattr(rows, "COPIES_PER_PIECE", 2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Treat every table as too large to broadcast or to inline as a list of keys."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(rows, "MAX_LISTED_KEYS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
