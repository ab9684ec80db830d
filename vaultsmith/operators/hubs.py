"""Hub loads: one row per business key ever seen."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.keys import hash_key
from vaultsmith.functions.rules import nonblank
from vaultsmith.functions.text import as_column, trim_spaces
from vaultsmith.operators.audit import stamp

HASH_KEY = "hash_key"
BUSINESS_KEY = "business_key"
HUB_COLUMNS = (HASH_KEY, BUSINESS_KEY, "load_date", "record_source")


def business_keys(rows: DataFrame, key: Column | str) -> DataFrame:
    """Distinct trimmed nonblank keys, as one ``business_key`` column.

    ``distinct`` on one narrow column is a hash aggregate with a map-side
    partial step, so repeated and hot keys collapse before the shuffle.
    """
    k = as_column(key)
    return rows.where(nonblank(k)).select(trim_spaces(k).alias(BUSINESS_KEY)).distinct()


def hub(
    rows: DataFrame,
    key: Column | str,
    record_source: str,
    load_ts: _dt.datetime | str,
) -> DataFrame:
    """The hub batch of ``rows``: hash key, business key and audit columns.

    Keys are case-sensitive and only U+0020 spaces are trimmed, so a key led
    by a tab stays a key of its own.
    """
    keys = business_keys(rows, key)
    hashed = keys.select(hash_key(BUSINESS_KEY).alias(HASH_KEY), BUSINESS_KEY)
    return stamp(hashed, record_source, load_ts)


def hub_lookup(hub_df: DataFrame, key_name: str, hash_name: str) -> DataFrame:
    """A hub's two key columns renamed for one role in a join."""
    return hub_df.select(
        F.col(BUSINESS_KEY).alias(key_name), F.col(HASH_KEY).alias(hash_name)
    )
