import os
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.scans import ScanRecorder
from tests.stops import WriteMonitor
from tests.tables import write_tables
from tillhouse.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def writes(monkeypatch) -> WriteMonitor:
    return WriteMonitor(monkeypatch)


@pytest.fixture
def scans(monkeypatch) -> ScanRecorder:
    return ScanRecorder(monkeypatch)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample warehouses sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> Path:
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))
