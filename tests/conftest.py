import os

import pytest

from tests import odd_tables
from tests.support import write_tables
from viewtally.operators.lookup import BROADCAST_LIMIT_SETTING
from viewtally.operators.skew import HOT_KEY_ROWS_SETTING
from viewtally.session import create_session
from viewtally.streaming.replay import SPAN_CONF_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a fractional-hour offset (UTC+05:45) so that any dependence on the time zone fails the tests.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Split a week of events into a few micro-batches that do not align with day or minute boundaries.
            SPAN_CONF_KEY: "230007000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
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
def no_broadcasts(configure):
    """Disable size-based broadcasts so that joins are planned as if both sides were large."""
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def small_keys_are_hot(configure):
    """Detect hot keys by relative frequency only, so that small tables exercise skew handling."""
    configure({HOT_KEY_ROWS_SETTING: "1"})
