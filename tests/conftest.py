import pytest

from marketloom.sources.store import TableStore
from tests.messy import write_messy_marketplace
from tests.support import start_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def unmerged(spark):
    """A session with several shuffle partitions, and AQE coalescing and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """A directory of small raw tables containing edge-case rows."""
    return write_messy_marketplace(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")
