import pytest

from tests.awkward_feeds import generate_edge_case_feeds, write_feeds
from tests.support import create_spark_session
from tierhouse import Warehouse
from tierhouse.session import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_spark_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Return a directory of small feeds with nulls, duplicates, spelling variants and late-arriving records."""
    return write_feeds(tmp_path_factory.mktemp("feeds"), generate_edge_case_feeds())


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small inputs stay spread across shuffle partitions, like a large table."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
