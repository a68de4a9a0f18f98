"""Wallet flows and the exclusion of swap transactions.

A transfer that shares its ``tx_hash`` with any swap on the network is part of
a trade, not a deposit or withdrawal, and is left out.  By default the test
follows SQL ``NOT IN`` rules: one NULL swap hash empties the result, and a
transfer with a NULL hash survives only when the network has no swaps.  It is
planned as an anti join plus a one-row scalar subquery, never as a
null-aware anti join, which Spark would run by broadcasting every swap hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.time import period_unit, time_bucket
from ledgerframe.sources.tables import address_list, on_network, restrict


def swap_hashes(swaps: DataFrame) -> DataFrame:
    """Distinct non-NULL swap transaction hashes, hash-partitioned on ``tx_hash``."""
    return swaps.select("tx_hash").where(F.col("tx_hash").isNotNull()).distinct()


def not_in_swaps(transfers: DataFrame, swaps: DataFrame, null_aware: bool = True,
                 prefilter: bool = False) -> DataFrame:
    """Transfers whose ``tx_hash`` is not among the swap hashes.

    ``null_aware=False`` only drops transfers whose non-NULL hash equals a
    non-NULL swap hash.  ``prefilter=True`` first narrows the swap hashes to
    those of the given transfers (a semi join whose small side adaptive
    execution broadcasts when its measured size allows), for callers that
    select few transfers, such as one wallet.
    """
    hashes = swap_hashes(swaps)
    if prefilter:
        mine = transfers.select("tx_hash").where(F.col("tx_hash").isNotNull()).distinct()
        hashes = hashes.join(mine, "tx_hash", "left_semi")
    kept = transfers.join(hashes, "tx_hash", "left_anti")
    if not null_aware:
        return kept
    # One scalar over the swaps says which kept rows survive NOT IN:
    # 'all' when there are no swaps, 'hashed' (rows with a hash) when no swap
    # hash is NULL, and 'none' otherwise.  It is referenced once, so it is
    # planned as a single subquery.
    n = F.count(F.lit(1))
    guard = swaps.select(
        F.when(n == 0, F.lit("all")).when(n == F.count("tx_hash"), F.lit("hashed")).otherwise(F.lit("none"))
    ).scalar()
    allowed = F.when(F.col("tx_hash").isNull(), F.array(F.lit("all"))).otherwise(
        F.array(F.lit("all"), F.lit("hashed"))
    )
    return kept.where(F.array_contains(allowed, guard))


def exclude_swaps(transfers: DataFrame, swaps: DataFrame, network: str,
                  null_aware: bool = True) -> DataFrame:
    """The network's transfers that belong to no swap transaction, repeats kept."""
    t = on_network(transfers, network)
    return not_in_swaps(t, on_network(swaps, network), null_aware).select(*transfers.columns)


def _flows(t: DataFrame, wallet_col_in, wallet_col_out, freq: str, with_address: bool) -> DataFrame:
    legs = F.array(
        F.struct(
            wallet_col_in.alias("address"),
            F.col("amount_usd").alias("amount_usd"),
            F.lit("inflow").alias("transaction_type"),
        ),
        F.struct(
            wallet_col_out.alias("address"),
            (-F.col("amount_usd")).alias("amount_usd"),
            F.lit("outflow").alias("transaction_type"),
        ),
    )
    out = t.select(time_bucket("block_timestamp", freq).alias("dt"), "symbol", F.inline(legs)).where(
        F.col("address").isNotNull()
    )
    cols = ["dt", "symbol", "amount_usd", "transaction_type"]
    return out.select("address", *cols) if with_address else out.select(*cols)


def wallet_flows(transfers: DataFrame, swaps: DataFrame, wallet, tokens, freq: str = "h",
                 network: str | None = None, null_aware: bool = True) -> DataFrame:
    """Signed USD deposits (``inflow``) and withdrawals (``outflow``) of wallets.

    Transfers count when they have a USD value, move a listed token and are
    not part of a swap transaction.  An inflow is a transfer to the wallet; an
    outflow is a transfer from it, negated; a transfer to oneself gives both.
    Nothing is aggregated.  One wallet gives ``dt, symbol, amount_usd,
    transaction_type`` ordered by ``dt``; a list or a one-column DataFrame of
    wallets adds a leading ``address``.
    An empty token list gives an empty, typed result.
    """
    period_unit(freq)
    if isinstance(wallet, DataFrame):
        flows = wallet_flows_all_wallets(transfers, swaps, tokens, freq, network, null_aware)
        return restrict(flows, "address", wallet)
    single = isinstance(wallet, str)
    wallets = address_list(wallet)
    t = on_network(transfers, network).where(F.col("amount_usd").isNotNull())
    t = restrict(t, "contract_address", tokens)
    t = t.where(
        (F.col("to_address").isin(wallets) | F.col("from_address").isin(wallets)) if wallets else F.lit(False)
    )
    t = not_in_swaps(t, on_network(swaps, network), null_aware, prefilter=True)
    to_w = F.when(F.col("to_address").isin(wallets), F.col("to_address")) if wallets else F.lit(None)
    from_w = F.when(F.col("from_address").isin(wallets), F.col("from_address")) if wallets else F.lit(None)
    out = _flows(t, to_w, from_w, freq, with_address=not single)
    return out.orderBy("dt") if single else out


def wallet_flows_all_wallets(transfers: DataFrame, swaps: DataFrame, tokens, freq: str = "h",
                             network: str | None = None, null_aware: bool = True) -> DataFrame:
    """Non-swap USD inflows and outflows of every wallet in the listed tokens."""
    period_unit(freq)
    t = on_network(transfers, network).where(F.col("amount_usd").isNotNull())
    t = restrict(t, "contract_address", tokens)
    t = not_in_swaps(t, on_network(swaps, network), null_aware)
    return _flows(t, F.col("to_address"), F.col("from_address"), freq, with_address=True)


def wallet_daily_net_flows(transfers: DataFrame, swaps: DataFrame, network: str) -> DataFrame:
    """Daily net non-swap USD flow per wallet and token for every wallet.

    Copies of a transfer count once.  NULL swap hashes are ignored.  A
    self-transfer adds to both sides of one wallet, nets to 0 and counts once.
    """
    # Hash on tx_hash once: that layout serves both the de-duplication on
    # (tx_hash, event_index) and the anti join on tx_hash, so the transfers
    # are shuffled once.  One transaction holds a bounded number of transfers.
    t = (
        on_network(transfers, network)
        .where(F.col("amount_usd").isNotNull())
        .repartition("tx_hash")
        .dropDuplicates(["tx_hash", "event_index"])
    )
    t = not_in_swaps(t, on_network(swaps, network), null_aware=False)
    amt = F.col("amount_usd")
    zero = F.lit(0.0)
    one_leg = F.array(F.struct(F.col("to_address").alias("address"), amt.alias("_in"), amt.alias("_out")))
    two_legs = F.array(
        F.struct(F.col("to_address").alias("address"), amt.alias("_in"), zero.alias("_out")),
        F.struct(F.col("from_address").alias("address"), zero.alias("_in"), amt.alias("_out")),
    )
    legs = t.select(
        "contract_address",
        F.date_trunc("day", "block_timestamp").alias("day"),
        F.inline(F.when(F.col("to_address") == F.col("from_address"), one_leg).otherwise(two_legs)),
    )
    return (
        legs.groupBy("address", "contract_address", "day")
        .agg(
            F.sum("_in").alias("inflow_usd"),
            F.sum("_out").alias("outflow_usd"),
            F.count(F.lit(1)).alias("transfers"),
        )
        .select(
            "address",
            "contract_address",
            "day",
            "inflow_usd",
            "outflow_usd",
            (F.col("inflow_usd") - F.col("outflow_usd")).alias("net_usd"),
            "transfers",
        )
    )


_TRANSFER_COLUMNS = """tx_hash, event_index, block_timestamp AT TIME ZONE 'UTC' AS block_timestamp, contract_address,
       symbol, from_address, to_address, origin_from_address, origin_to_address, amount_usd, network,
       inserted_timestamp AT TIME ZONE 'UTC' AS inserted_timestamp"""

# DuckDB statements of the wallet operators; DuckDB's NOT IN has the SQL NULL rules.
EXCLUDE_SWAPS_SQL = f"""
SELECT {_TRANSFER_COLUMNS}
FROM token_transfers
WHERE network = '$network' AND tx_hash NOT IN (SELECT tx_hash FROM dex_swaps WHERE network = '$network')
"""

WALLET_FLOWS_SQL = """
WITH t AS (
  SELECT * FROM token_transfers
  WHERE network = '$network' AND amount_usd IS NOT NULL AND contract_address IN ($token_list)
    AND tx_hash NOT IN (SELECT tx_hash FROM dex_swaps WHERE network = '$network')
)
SELECT date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt, symbol, amount_usd, 'inflow' AS transaction_type
FROM t WHERE to_address = lower('$wallet')
UNION ALL
SELECT date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC'), symbol, -amount_usd, 'outflow'
FROM t WHERE from_address = lower('$wallet')
ORDER BY dt
"""

WALLET_FLOWS_WITHOUT_NULL_GUARD_SQL = """
WITH t AS (
  SELECT * FROM token_transfers x
  WHERE network = '$network' AND amount_usd IS NOT NULL AND contract_address IN ($token_list)
    AND NOT EXISTS (SELECT 1 FROM dex_swaps s WHERE s.network = '$network' AND s.tx_hash = x.tx_hash)
)
SELECT date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt, symbol, amount_usd, 'inflow' AS transaction_type
FROM t WHERE to_address = lower('$wallet')
UNION ALL
SELECT date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC'), symbol, -amount_usd, 'outflow'
FROM t WHERE from_address = lower('$wallet')
ORDER BY dt
"""

WALLET_FLOWS_ALL_WALLETS_SQL = """
WITH t AS (
  SELECT * FROM token_transfers
  WHERE network = '$network' AND amount_usd IS NOT NULL AND contract_address IN ($token_list)
    AND tx_hash NOT IN (SELECT tx_hash FROM dex_swaps WHERE network = '$network')
)
SELECT to_address AS address, date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt, symbol, amount_usd,
       'inflow' AS transaction_type FROM t
UNION ALL
SELECT from_address, date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC'), symbol, -amount_usd, 'outflow' FROM t
"""

WALLET_DAILY_NET_FLOWS_SQL = """
WITH u AS (
  SELECT DISTINCT ON (tx_hash, event_index) * FROM token_transfers WHERE network = '$network'
), k AS (
  SELECT * FROM u WHERE amount_usd IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dex_swaps s WHERE s.network = '$network' AND s.tx_hash = u.tx_hash)
), legs AS (
  SELECT to_address AS address, contract_address, date_trunc('day', block_timestamp AT TIME ZONE 'UTC') AS day,
         amount_usd AS i, 0.0 AS o, tx_hash, event_index FROM k
  UNION ALL
  SELECT from_address, contract_address, date_trunc('day', block_timestamp AT TIME ZONE 'UTC'),
         0.0, amount_usd, tx_hash, event_index FROM k
)
SELECT address, contract_address, day, sum(i) AS inflow_usd, sum(o) AS outflow_usd, sum(i) - sum(o) AS net_usd,
       count(DISTINCT (tx_hash, event_index))::BIGINT AS transfers
FROM legs GROUP BY 1, 2, 3
"""
