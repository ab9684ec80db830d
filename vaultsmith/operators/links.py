"""Link loads: relationships between hubs, keyed by hashes.

Two families share these helpers:

* **pair links** are keyed by the hash of their role hash keys, so a row
  depends only on the raw ids of its roles. The ids are reduced to distinct
  combinations *before* any hub join; the joins then touch one row per
  relationship instead of one per source row, and a hot id is collapsed
  map-side instead of skewing a join partition.
* **row links** are keyed by a hash of the source row's own id and keep one
  row per such key.

Hub lookups are plain equi-joins. Hubs grow with the data, so they are never
broadcast by hint: Spark broadcasts a hub only when its measured size is under
the broadcast threshold, and adaptive execution splits partitions that a hot
key skews.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.keys import hash_key, link_hash, surrogate_key
from vaultsmith.operators.audit import stamp
from vaultsmith.operators.dedup import one_per_key
from vaultsmith.operators.hubs import hub_lookup
from vaultsmith.sources.scratch import stored

#: An id whose rows combine into more pairs than this is combined block by block.
LARGE_ID_PAIRS = 100_000
#: Values of one side in a block; two blocks give at most about the square of this.
BLOCK_VALUES = 1_000


@dataclass(frozen=True)
class Role:
    """One hub a link points to.

    ``column`` holds the business key in the input rows; the role's hash key
    is written as ``<name>_hashkey``. With ``hub=None`` the key is known to be
    in its hub by construction (the hub was loaded from the same rows under
    rules these rows already pass), so the hash is computed without a join.
    """

    column: str
    name: str
    hub: DataFrame | None = None

    @property
    def hash_column(self) -> str:
        return f"{self.name}_hashkey"


def resolve(df: DataFrame, column: str, hub_df: DataFrame, hash_name: str) -> DataFrame:
    """Adds the hub hash key of ``column``; rows the hub lacks are dropped."""
    return df.join(hub_lookup(hub_df, column, hash_name), on=column, how="inner")


def attach(df: DataFrame, role: Role) -> DataFrame:
    """Adds one role's hash key, by hub lookup or, when implied, by hashing."""
    if role.hub is None:
        return df.withColumn(role.hash_column, hash_key(role.column))
    return resolve(df, role.column, role.hub, role.hash_column)


def _columns(*groups) -> list[str]:
    return list(dict.fromkeys(c for g in groups for c in g))


def pair_link_keys(
    rows: DataFrame,
    roles: list[Role],
    key: str = "link_hashkey",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct ``keep`` ids with the pair key and role hash keys.

    With ``keep`` empty this is the link itself (without audit columns).
    Keeping an id, such as an order id, gives the mapping from that id to the
    link keys it takes part in.
    """
    ids = rows.select(*_columns(keep, [r.column for r in roles])).distinct()
    for role in roles:
        ids = attach(ids, role)
    hashes = [r.hash_column for r in roles]
    return ids.select(*keep, link_hash(*hashes).alias(key), *hashes)


def pair_link(
    rows: DataFrame,
    roles: list[Role],
    record_source: str,
    load_ts: _dt.datetime | str,
    key: str = "link_hashkey",
) -> DataFrame:
    """A pair link batch: one row per distinct combination of role keys.

    Hub business keys are unique, so distinct raw ids give distinct keys and
    no second de-duplication is needed.
    """
    return stamp(pair_link_keys(rows, roles, key), record_source, load_ts)


def _blocks(rows: DataFrame, on: str, value: str, large: DataFrame, count: str) -> tuple[DataFrame, DataFrame]:
    """The large ids of each value as ``<value>_ids``, and per large id its values in blocks of equal ids."""
    ids = f"{value}_ids"
    entry = F.struct(on, *[c for c in large.columns if c != on])
    of_value = rows.join(large, on).groupBy(value).agg(F.sort_array(F.collect_set(entry)).alias(ids))
    block = F.pmod(F.xxhash64(value), F.ceil(F.col(count) / BLOCK_VALUES))
    blocks = of_value.select(value, ids, F.inline(ids)).groupBy(on, ids, block.alias("block")).agg(F.collect_list(value).alias(value))
    return of_value, blocks.drop("block")


def pairs_through(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Distinct pairs of a ``left`` and a ``right`` value whose rows share an id.

    Both sides have the id and one value. Where an id stands on many rows of
    both sides, as a blank one may, its pairs grow with the product of the two.
    Such pairs are never shuffled to find repeats: the values of each large id
    are sent in blocks, every two blocks are combined by some task, and a pair
    that several ids give is taken from the least of them.
    """
    left, right = stored(left, "left-values"), stored(right, "right-values")  # each is read several times
    (a,), (b,) = ([c for c in side.columns if c != on] for side in (left, right))
    counts = left.groupBy(on).agg(F.count(F.lit(1)).alias("lefts")).join(right.groupBy(on).agg(F.count(F.lit(1)).alias("rights")), on)
    large = stored(counts.where(F.col("lefts") * F.col("rights") > LARGE_ID_PAIRS), "large-ids")
    total = large.agg(F.sum(F.col("lefts") * F.col("rights"))).first()[0]
    if total is None:
        return left.join(right, on).select(a, b).distinct()
    of_left, left_blocks = _blocks(left, on, a, large, "lefts")
    of_right, right_blocks = _blocks(right, on, b, large, "rights")
    a_ids, b_ids = F.col(f"{a}_ids"), F.col(f"{b}_ids")

    least = F.array_min(F.array_intersect(a_ids, b_ids))[on]
    both = left_blocks.join(right_blocks, on).where(least == F.col(on)).select(a, b)
    # So many partitions that each gives about as many pairs as two full blocks.
    spread = both.repartition(int(total // BLOCK_VALUES**2) + 1)
    many = spread.select(F.explode(a).alias(a), b).select(a, F.explode(b).alias(b))

    few = left.join(large, on, "left_anti").join(right, on).select(a, b).distinct()
    few = few.join(of_left, a, "left").join(of_right, b, "left")
    return many.union(few.where(~F.coalesce(F.arrays_overlap(a_ids, b_ids), F.lit(False))).select(a, b))


def row_link_rows(
    rows: DataFrame, key_columns: list[str], key: str, roles: list[Role]
) -> DataFrame:
    """Every qualifying row with its ids, its link key and role hash keys.

    This is the row link before one row per key is chosen; data checks run on
    it so that repeated source ids stay visible.
    """
    df = rows.select(*_columns(key_columns, [r.column for r in roles]))
    for role in roles:
        df = attach(df, role)
    return df.select(
        surrogate_key(*key_columns).alias(key),
        *_columns(key_columns, [r.column for r in roles]),
        *[r.hash_column for r in roles],
    )


def row_link(
    rows: DataFrame,
    key_columns: list[str],
    key: str,
    roles: list[Role],
    record_source: str,
    load_ts: _dt.datetime | str,
) -> DataFrame:
    """A row link batch: one row per link key, role keys from one of its rows."""
    linked = row_link_rows(rows, key_columns, key, roles)
    chosen = one_per_key(linked.select(key, *[r.hash_column for r in roles]), key)
    return stamp(chosen, record_source, load_ts)
