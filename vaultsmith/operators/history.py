"""Tables that keep every version of a row, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extend_history(history: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """``history`` after one load of ``batch``.

    A row of the batch (one per key, with its ``load_date``) starts a version if
    its key is new or any other column differs from the key's open version,
    which then ends. Nulls are equal. Keys the batch lacks stay as they are.
    ``valid_from`` and ``valid_to`` take the place of ``load_date``.
    """
    at = batch.columns.index("load_date")
    values = [c for c in batch.columns if c not in (key, "load_date")]
    names = [*batch.columns[:at], "valid_from", "valid_to", *batch.columns[at + 1 :]]
    if history is None:
        first = batch.withColumn("valid_from", F.col("load_date")).withColumn("valid_to", F.lit(None).cast("timestamp"))
        return first.select(names)

    old = history.select(F.col(key).alias("old_key"), F.struct(*values).alias("old"), "valid_from", "valid_to")
    new = batch.select(F.col(key).alias("new_key"), F.struct(*values).alias("new"), "load_date")
    both = old.join(new, (F.col("old_key") == F.col("new_key")) & F.col("valid_to").isNull(), "full")
    known, came = F.col("old_key").isNotNull(), F.col("new_key").isNotNull()
    changed = came & ~F.col("old").eqNullSafe(F.col("new"))

    def version(side: str, start, end):
        return F.struct(F.col(f"{side}_key").alias(key), *(F.col(side)[c].alias(c) for c in values), start.alias("valid_from"), end.alias("valid_to"))

    kept = version("old", F.col("valid_from"), F.when(changed, F.col("load_date")).otherwise(F.col("valid_to")))
    started = version("new", F.col("load_date"), F.lit(None).cast("timestamp"))
    versions = F.array_compact(F.array(F.when(known, kept), F.when(came & (~known | changed), started)))
    return both.select(F.inline(versions)).select(names)
