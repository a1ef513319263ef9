"""The text jobs run Python on the executors, which must find the package."""

import pytest

from replaylab.llm.shipping import ship_library


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_library(spark)
