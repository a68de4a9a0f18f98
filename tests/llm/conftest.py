import pytest

from tests.conftest import ROOT


@pytest.fixture(autouse=True)
def workers_find_the_library(spark):
    spark.sparkContext.environment.setdefault("PYTHONPATH", ROOT)
