from __future__ import annotations

import os
from pathlib import Path

import pytest

from skyledger.operators.stations import Register
from skyledger.runtime import BROADCAST_BYTES, FOLD_ROWS, SLICE_ROWS, TASK_ROWS
from skyledger.schemas import LANDED_TABLE_SCHEMAS
from skyledger.session import build_session, local_settings
from skyledger.sources.store import Store
from tests.builders import make_df
from tests.odd_network import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in an unusual time zone, since no result should depend on the session time zone."""
    settings = local_settings(4) | {"spark.sql.session.timeZone": "America/St_Johns"}
    # The tests run thousands of tiny jobs, so the JVM's optimizing JIT compiler costs more time than it saves.
    settings[
        "spark.driver.extraJavaOptions"
    ] += " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    session = build_session("skyledger-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_network"))


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so that small inputs exercise the code paths for hot keys and large tables."""
    limits = {BROADCAST_BYTES: 0, SLICE_ROWS: 4, FOLD_ROWS: 20}
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    for setting, value in limits.items():
        spark.conf.set(setting.key, value)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    for setting in limits:
        spark.conf.unset(setting.key)


@pytest.fixture
def task_rows(spark):
    """Lower the rows per task so that 1,000 rows need more tasks than the session has shuffle partitions."""
    spark.conf.set(TASK_ROWS.key, 50)
    yield TASK_ROWS.get(spark)
    spark.conf.unset(TASK_ROWS.key)


@pytest.fixture
def merging_session(spark):
    """Create a session with small tasks and many shuffle partitions, which AQE coalesces wherever possible."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS.key, 50)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    return session


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test on both the default and the large-data code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def register(spark) -> Register:
    zones = {
        "Lagos": "Africa/Lagos",
        "Cairo": "Africa/Cairo",
        "Nozone": None,
        "Badzone": "Africa/Nowhere",
    }
    stations = [
        {"city": city, "country": "Testland", "zone_name": zone}
        for city, zone in zones.items()
    ]
    return Register.of(make_df(spark, LANDED_TABLE_SCHEMAS["stations"], stations))
