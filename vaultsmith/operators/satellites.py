"""Satellite loads: the current valid attributes of each key."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.operators.audit import stamp
from vaultsmith.operators.dedup import one_per_key
from vaultsmith.operators.hubs import BUSINESS_KEY

_PARENT = "__parent_key"
_FOUND = "__parent_found"


def require_parent(df: DataFrame, expr: Column, hub_df: DataFrame) -> DataFrame:
    """Keeps rows whose value of ``expr`` is a business key of the hub.

    A left semi join: the hub contributes only its key column and never
    multiplies rows.
    """
    keys = hub_df.select(F.col(BUSINESS_KEY).alias(_PARENT))
    return df.join(keys, expr == keys[_PARENT], "left_semi")


def require_listed(df: DataFrame, expr: Column, lookup: DataFrame) -> DataFrame:
    """Keeps rows whose value of ``expr`` is in a one-column lookup table.

    A semi join; Spark sends a small lookup to every task, without a shuffle.
    """
    keys = lookup.select(F.col(lookup.columns[0]).alias(_PARENT))
    return df.join(keys, expr == keys[_PARENT], "left_semi")


def optional_parent(df: DataFrame, expr: Column, hub_df: DataFrame) -> DataFrame:
    """Keeps rows whose value of ``expr`` is null or a key of the hub.

    Written as a left join to the hub's unique keys and a filter, which stays
    an equi-join; an ``OR`` inside a join condition would force a nested loop.
    """
    keys = hub_df.select(F.col(BUSINESS_KEY).alias(_PARENT), F.lit(True).alias(_FOUND))
    joined = df.join(keys, expr == keys[_PARENT], "left")
    return joined.where(expr.isNull() | F.col(_FOUND).isNotNull()).select(*df.columns)


def unseen(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key the target lacks."""
    return batch.join(target.select(key), on=key, how="left_anti")


def satellite(
    rows: DataFrame,
    key: str,
    columns: list[tuple[str, Column]],
    where: Column | None,
    record_source: str,
    load_ts: _dt.datetime | str,
    parents: list[tuple[Column, DataFrame]] = (),
    lookups: list[tuple[Column, DataFrame]] = (),
) -> DataFrame:
    """A satellite batch: filtered, checked against parents, one row per key.

    Rules test the input columns before the output is projected, so a rule on
    a column that the output renames or trims still sees the raw value.
    """
    df = rows if where is None else rows.where(where)
    for expr, lookup in lookups:
        df = require_listed(df, expr, lookup)
    for expr, hub_df in parents:
        df = require_parent(df, expr, hub_df)
    projected = df.select(*[e.alias(n) for n, e in columns])
    return stamp(one_per_key(projected, key), record_source, load_ts)
