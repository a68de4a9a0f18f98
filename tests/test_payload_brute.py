"""Every response decoder against its plain-Python version, on real response tables."""

import pyarrow.parquet as pq
import pytest

from ledgerframe.plans import jobs
from tests import brute_payloads as brute
from tests.conftest import data_dir
from tests.helpers import assert_same_bag, spark_rows

SIMPLE = [
    "payload_latest_attempts", "payload_rejects", "pool_snapshot", "pool_yield_history",
    "query_result_rows", "token_spot_price", "coin_price_history", "coin_price_daily_close",
    "coin_markets", "coin_list", "asset_platforms", "saved_query_latest", "vault_apy_history",
    "macro_observations", "macro_series", "concat_pages", "pool_screen", "yield_research", "token_usd_price",
]
WITH_CHAIN_MAP = ["token_contracts", "token_decimals", "coin_list_contracts"]
BRUTE = {"payload_latest_attempts": brute.latest_attempts, "payload_rejects": brute.rejects}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", SIMPLE + WITH_CHAIN_MAP + ["filter_pools"])
def test_decoder_matches_plain_python(spark, name, scale):
    tables = data_dir(scale)
    rows = brute.load(tables)
    if name in WITH_CHAIN_MAP:
        cm = {r["platform"]: r["network"] for r in pq.read_table(f"{tables}/chain_map.parquet").to_pylist()}
        want = getattr(brute, name)(rows, cm)
    elif name == "filter_pools":
        want = brute.filter_pools(rows, jobs.YIELD_POOL)
    else:
        want = BRUTE.get(name, getattr(brute, name, None))(rows)
    got = spark_rows(getattr(jobs, name)(spark, tables))
    if name == "payload_latest_attempts":
        got = [tuple(dict(v) if isinstance(v, dict) else v for v in r) for r in got]
    assert_same_bag(got, want, f"{name}@{scale}")
