import random

import pytest

from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)
