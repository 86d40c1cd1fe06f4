import pytest

from gleanery.session import SHUFFLE_PARTITIONS_KEY, setting


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with setting(spark, SHUFFLE_PARTITIONS_KEY, 3):
        yield
