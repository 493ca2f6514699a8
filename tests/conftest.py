from __future__ import annotations

import os

import pytest

from tests import samples
from tillroll.runtime.session import build_session
from tillroll.runtime.storage import Folder, unique_name
from tillroll.sources.lake import Lake
from tillroll.sources.warehouse import Warehouse

SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with task retries. Results must not depend on its unusual time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return samples.write_snapshot(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request) -> str:
    """Parametrize a test over the regular, edge-case and empty snapshots."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{unique_name()}_"
    )


@pytest.fixture
def cut_power(monkeypatch):
    """Simulate a crash: ``cut_power(n)`` allows n more file moves, then fails exactly one."""
    original_move = Folder.move

    def inject_failure(moves_left: int, within: str = "") -> None:
        def failing_move(folder: Folder, source: str, target: str) -> None:
            nonlocal moves_left
            if within in folder.path:
                moves_left -= 1
                if moves_left == -1:
                    raise samples.PowerCut
            original_move(folder, source, target)

        monkeypatch.setattr(Folder, "move", failing_move)

    return inject_failure
