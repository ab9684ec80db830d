"""One row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def one_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keeps one row per key, with the columns in their original order.

    The kept row is the smallest by the other columns, compared in order with
    nulls first, so the result does not depend on row order, partitioning or
    retries. It is an aggregate, not a window: Spark first reduces each key
    inside every map task and shuffles only those partial rows, so a hot key
    holding a third of the table never reaches one task whole.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    reduced = df.groupBy(*keys).agg(F.min(F.struct(*others)).alias(_ROW))
    return reduced.select(
        *[F.col(c) if c in keys else F.col(f"{_ROW}.{c}").alias(c) for c in df.columns]
    )
