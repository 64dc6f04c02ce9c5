"""Use few shuffle partitions in streaming tests, since each one commits its own state store."""

import pytest

from tests.support import temporary_conf


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with temporary_conf(spark, "spark.sql.shuffle.partitions", "2"):
        yield
