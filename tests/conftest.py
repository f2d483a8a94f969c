import itertools

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import get_sample_archive_path, write_archive
from tillstream.session import build_session
from tillstream.sinks.tables import Warehouse

settings.register_profile(
    "spark", deadline=None, max_examples=8, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    work_dir = tmp_path_factory.mktemp("spark")
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(work_dir)
        session = build_session(
            "tillstream-tests",
            {
                "spark.master": "local[*]",
                "spark.driver.memory": "3g",
                "spark.sql.shuffle.partitions": "8",
                "spark.checkpoint.dir": str(work_dir / "checkpoints"),
                "spark.ui.showConsoleProgress": "false",
                # The sample data spans a DST gap in this time zone, which must not affect results.
                "spark.sql.session.timeZone": "America/New_York",
            },
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_once(monkeypatch):
    """Simulate a killed job by making a function raise once, after its n-th call completes."""

    def inject_failure(owner, name: str, after_call: int = 1) -> None:
        original = getattr(owner, name)
        call_counter = itertools.count(1)

        def wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            if next(call_counter) == after_call:
                raise InterruptedError("stopped by the test")
            return result

        monkeypatch.setattr(owner, name, wrapper)

    return inject_failure


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_archive_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))
