import pytest

from cohortcast.runtime import get_shared_folder


@pytest.fixture(scope="session")
def spark(spark):
    """Return the shared SparkSession with its checkpoint directory set."""
    get_shared_folder(spark)
    return spark
