"""Declared schemas of the chain tables, the response log and the chain map."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _TS, _I = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TOKEN_TRANSFERS = _struct(
    ("tx_hash", _S),
    ("event_index", _I),
    ("block_timestamp", _TS),
    ("contract_address", _S),
    ("symbol", _S),
    ("from_address", _S),
    ("to_address", _S),
    ("origin_from_address", _S),
    ("origin_to_address", _S),
    ("amount_usd", _D),
    ("network", _S),
    ("inserted_timestamp", _TS),
)

DEX_SWAPS = _struct(
    ("ez_dex_swaps_id", _S),
    ("tx_hash", _S),
    ("block_timestamp", _TS),
    ("token_in", _S),
    ("token_out", _S),
    ("amount_in", _D),
    ("amount_out", _D),
    ("network", _S),
    ("inserted_timestamp", _TS),
)

PRICES_HOURLY = _struct(
    ("hour", _TS),
    ("token_address", _S),
    ("symbol", _S),
    ("price", _D),
    ("network", _S),
)

BALANCE_DELTAS = _struct(
    ("block_timestamp", _TS),
    ("user_address", _S),
    ("contract_address", _S),
    ("symbol", _S),
    ("current_bal", _D),
    ("decimals", _I),
    ("network", _S),
)

TRANSFER_AMOUNTS = _struct(
    ("tx_hash", _S),
    ("event_index", _I),
    ("amount", _D),
    ("network", _S),
)

CURRENT_BALANCES = _struct(
    ("user_address", _S),
    ("contract_address", _S),
    ("symbol", _S),
    ("current_bal", _D),
    ("decimals", _I),
    ("usd_value_now", _D),
    ("network", _S),
)

PAYLOADS = _struct(
    ("source", _S),
    ("request_id", _S),
    ("request", T.MapType(_S, _S)),
    ("page", _I),
    ("status", _I),
    ("fetched_at", _TS),
    ("body", _S),
)

CHAIN_MAP = _struct(("platform", _S), ("network", _S))

# The five chain tables, by name.
CHAIN_TABLES = {
    "token_transfers": TOKEN_TRANSFERS,
    "dex_swaps": DEX_SWAPS,
    "prices_hourly": PRICES_HOURLY,
    "balance_deltas": BALANCE_DELTAS,
    "current_balances": CURRENT_BALANCES,
}

# Every table the library reads, by name.
TABLES = {**CHAIN_TABLES, "transfer_amounts": TRANSFER_AMOUNTS, "payloads": PAYLOADS, "chain_map": CHAIN_MAP}
