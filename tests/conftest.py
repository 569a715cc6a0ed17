import logging

import pytest

from tests import odd_tables
from tests.support import sample_dir
from txnlens.operators.scale import BROADCAST_LIMIT_SETTING
from txnlens.session import build_session, temporary_settings
from txnlens.sources.catalog import load_table
from txnlens.sources.settings import load_aliases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task, since tasks can be retried on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Lets streaming queries reuse generated classes, which greatly speeds up the tests.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with daylight saving to expose time-zone-dependent behavior.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def aliases(spark, sample) -> dict[str, list[str]]:
    return load_aliases(load_table(spark, sample, "field_aliases"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def barren(spark, tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("barren"), odd_tables.generate_null_rows()
    )


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, logger="txnlens")
    return caplog


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
