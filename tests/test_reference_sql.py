"""Each packaged query against an independently written DuckDB statement."""

import pytest

from ledgerframe.plans import jobs
from tests.conftest import data_dir
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows

NAMES = sorted(jobs.REFERENCE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    got = spark_rows(getattr(jobs, name)(spark, tables))
    want = duckdb_rows(tables, jobs.reference_sql(name))
    assert_same_bag(got, want, f"{name}@{scale}")
