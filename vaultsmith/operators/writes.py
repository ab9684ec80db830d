"""How a batch combines with a table's current rows.

Each function returns the rows to write, as a lazy ``DataFrame``; storing
them is the job of the table store. A missing target (``None``) is a first
load, which takes the whole batch.

Every combination is one join on the key: the batch is de-duplicated on its
key beforehand, so no step multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The batch rows to add to a table with no key check.

    The result is only the new rows; the table is the union of its batches.
    """
    return batch


def insert_new(
    target: DataFrame | None,
    batch: DataFrame,
    key: str | list[str],
) -> DataFrame:
    """Batch rows whose key the table lacks, to be added to it.

    Existing rows are never rewritten, so the first ``load_date`` of a key
    survives every later load.
    """
    if target is None:
        return batch
    keys = _keys(key)
    return batch.join(target.select(*keys), on=keys, how="left_anti")


_IN_BATCH = "__in_batch"


def _merge(
    target: DataFrame, batch: DataFrame, keys: list[str], how: str, add_columns: bool
) -> DataFrame:
    """Target and batch joined once on the key, batch values winning on matches.

    The batch is de-duplicated on its key before it gets here, so it is
    already partitioned by the key: only the stored table is shuffled, and
    the batch is computed once.
    """
    extra = [c for c in batch.columns if c not in target.columns]
    if extra and not add_columns:
        raise ValueError(f"batch brings columns the table lacks: {extra}")
    t = target.alias("t")
    b = batch.withColumn(_IN_BATCH, F.lit(True)).alias("b")
    joined = t.join(b, on=keys, how=how)
    matched = F.col(f"b.{_IN_BATCH}").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in batch.columns:
            cols.append(F.when(matched, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    cols += [F.col(f"b.{c}").alias(c) for c in extra]
    return joined.select(*cols)


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: str | list[str],
    add_columns: bool = True,
) -> DataFrame:
    """The whole table after merging the batch on ``key``.

    Matched rows are replaced, ``load_date`` included; new keys are inserted;
    nothing is deleted. With ``add_columns`` the batch may bring columns the
    table lacks: they are appended to the table's columns and are null on
    rows the batch does not touch. Columns the batch lacks keep the table's
    values on matched rows and are null on new ones.
    """
    if target is None:
        return batch
    keys = _keys(key)
    return _merge(target, batch, keys, "full_outer", add_columns)


def upsert_existing_only(
    target: DataFrame | None, batch: DataFrame, key: str | list[str]
) -> DataFrame:
    """Merges only the batch rows whose key the table already holds."""
    if target is None:
        return batch.where(F.lit(False))
    return _merge(target, batch, _keys(key), "left", add_columns=True)


def add_counts(target: DataFrame | None, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """The table with the numbers of the batch added to those of the same key."""
    keys = _keys(key)
    both = batch if target is None else target.unionByName(batch)
    return both.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in batch.columns if c not in keys))
