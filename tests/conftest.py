import itertools
import os
import time

import pytest

from tests.awkward_tables import write_edge_case_tables
from tierseries.operators import archive, revisions
from tierseries.session import build_session
from tierseries.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Shared session. The time zone deliberately observes DST, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def backward_clock(monkeypatch):
    """Patch ``time.time`` and ``time.time_ns`` to go back one minute on every call."""
    seconds = itertools.count(int(time.time()), -60)
    monkeypatch.setattr(time, "time", lambda: float(next(seconds)))
    monkeypatch.setattr(time, "time_ns", lambda: next(seconds) * 10**9)


@pytest.fixture
def slicing_session(spark, monkeypatch):
    """Session in which keys with more than seven rows count as skewed and are split into slices."""

    def find_skewed_keys(df, keys, *_):
        return df.groupBy(*keys).count().filter("count > 7").select(*keys)

    for module in (archive, revisions):
        monkeypatch.setattr(module, "crowded_keys", find_skewed_keys)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "9")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
