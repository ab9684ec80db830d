"""The whole vault load as one restartable Spark job.

The load runs in four fixed steps, so no scheduler is needed:

1. staging tables;
2. every hub (satellites and links may need several);
3. satellites and links, except the order-line links;
4. the order-line links, which read the order links of the same run.

Targets inside a step are independent and are submitted as concurrent Spark
jobs, which keeps the cluster busy while one job waits on a straggler.

Each target is written as a new committed version in a
:class:`~vaultsmith.sources.store.TableStore` under the run's id:

* staging tables, satellites and pair links are merged on their key and
  never lose a row (upsert), satellites adding new columns;
* hubs add only unseen keys (insert-only);
* row links append their whole batch.

A target already committed for this run is skipped, so a load that stopped
part-way is finished by starting it again with the same parameters: no
target is lost, half-written or loaded twice. Hubs are written first and
read back by later steps, which both shares them and cuts the lineage.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsmith.operators.audit import run_id as make_run_id
from vaultsmith.operators.history import extend_history
from vaultsmith.operators.writes import add_counts, append, insert_new, upsert, upsert_existing_only
from vaultsmith.plans.hubs import HUBS, hub_batch
from vaultsmith.plans.links import (
    LINK_DEPENDENCIES,
    LINK_HUBS,
    LINK_KEYS,
    LINK_SOURCES,
    is_pair_link,
    link_batch,
)
from vaultsmith.plans.satellites import (
    SATELLITES,
    satellite_batch,
    satellite_hubs,
    satellite_lookups,
)
from vaultsmith.operators.audit import timestamp_literal
from vaultsmith.plans.reports import rejected_rows
from vaultsmith.plans.staging import stg_accounts, stg_contacts
from vaultsmith.sources.lookups import LOOKUPS
from vaultsmith.sources.scratch import stored
from vaultsmith.sources.store import BATCH, SLICES, SNAPSHOT, TableStore, slice_of

QUARANTINE_TABLE = "rejected_source_rows"
STAGING_TABLES = {"stg_accounts": ("accounts", "accountid"), "stg_contacts": ("contacts", "contactid")}


def plan_targets(
    source_names: set[str] | list[str], lookup_names: set[str] | list[str] = ()
) -> list[list[str]]:
    """The targets the given sources can load, grouped by step, in order."""
    have = set(source_names)
    lookups = set(lookup_names)
    staging = [t for t, (s, _) in STAGING_TABLES.items() if s in have]
    hubs = [h for h, d in HUBS.items() if d.source in have]
    hub_set = set(hubs)
    sats = [
        s
        for s, d in SATELLITES.items()
        if d.source in have
        and set(satellite_hubs(s)) <= hub_set
        and set(satellite_lookups(s)) <= lookups
    ]
    links = [
        n
        for n in LINK_SOURCES
        if LINK_SOURCES[n] in have and set(LINK_HUBS[n]) <= hub_set
    ]
    later = [n for n in links if n in LINK_DEPENDENCIES and LINK_DEPENDENCIES[n] in links]
    now = [n for n in links if n not in LINK_DEPENDENCIES]
    return [staging, hubs, now + sats, later]


def all_targets() -> list[str]:
    """Every target the vault can hold, whatever sources there are."""
    return [*STAGING_TABLES, *HUBS, *LINK_SOURCES, *SATELLITES]


def needed_tables(target: str) -> set[str]:
    """The sources, and lists without a default, that a target cannot be loaded without."""
    if target in STAGING_TABLES:
        return {STAGING_TABLES[target][0]}
    if target in HUBS:
        return {HUBS[target].source}
    if target in SATELLITES:
        lists = {n for n in satellite_lookups(target) if LOOKUPS[n][1] is None}
        return {SATELLITES[target].source} | lists | {HUBS[h].source for h in satellite_hubs(target)}
    needed = {LINK_SOURCES[target]} | {HUBS[h].source for h in LINK_HUBS[target]}
    return needed | needed_tables(LINK_DEPENDENCIES[target]) if target in LINK_DEPENDENCIES else needed


def write_kind(target: str) -> str:
    """Hubs and row links grow by batches; the rest are rewritten snapshots."""
    if target in HUBS or (target in LINK_SOURCES and not is_pair_link(target)):
        return BATCH
    return SNAPSHOT


# How a batch combines with a stored table.
INSERT_NEW = "insert_new"
UPSERT = "upsert"
UPSERT_EXISTING_ONLY = "upsert_existing_only"
APPEND = "append"
HISTORY = "history"
ADD_COUNTS = "add_counts"


def merge_into(
    store: TableStore,
    table: str,
    batch: DataFrame,
    run_id: str,
    mode: str,
    key: str | list[str] | None = None,
) -> bool:
    """Combines a batch with a stored table and commits the result for ``run_id``.

    ``insert_new`` and ``append`` write only the added rows as a new batch
    of the table; ``upsert``, ``upsert_existing_only``, ``history`` (which
    keeps replaced versions) and ``add_counts`` write a new snapshot, or only the slices of a large
    table that hold keys of the batch. A run that has already committed the table is skipped, which
    makes every run safe to repeat. Returns True if it wrote.
    """
    if store.committed(table, run_id):
        return False
    if mode in _COMBINE:
        _merge_slices(store, table, batch, run_id, _COMBINE[mode], key)
    elif mode == INSERT_NEW:
        store.write(table, insert_new(store.read(table, exclude_run=run_id), batch, key), run_id, BATCH)
    elif mode == APPEND:
        store.write(table, append(None, batch), run_id, BATCH)
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    return True


_COMBINE = {UPSERT: upsert, UPSERT_EXISTING_ONLY: upsert_existing_only, HISTORY: extend_history, ADD_COUNTS: add_counts}


def _merge_slices(store: TableStore, table: str, batch: DataFrame, run_id: str, combine, key: str | list[str]) -> None:
    """Merges a batch into the slices that hold its keys; the rest of the table is neither read nor written.

    The whole table is written anew while it is small, when it has outgrown its
    slices, and when the batch brings new columns.
    """
    current = store.read(table)
    slices, fitting = (store.slice_count(table), store.fitting_slices(table)) if current is not None else (1, 1)
    if fitting > 2 * slices or slices == 1 or set(batch.columns) - set(current.columns) - {"load_date"}:
        store.write(table, combine(current, batch, key), run_id, SNAPSHOT, key, max(slices, fitting))
        return
    batch = stored(batch, "merge-batch")
    touched = [r[0] for r in batch.select(slice_of(key, slices)).distinct().collect()]  # at most one name per slice
    store.write(table, combine(store.read_slices(table, touched), batch, key), run_id, SLICES, key, slices)


def write_mode(target: str) -> str:
    """How each vault target takes a batch."""
    if target in HUBS:
        return INSERT_NEW
    if write_kind(target) == BATCH:
        return APPEND
    return UPSERT


def target_key(target: str) -> str:
    if target in STAGING_TABLES:
        return STAGING_TABLES[target][1]
    if target in HUBS:
        # One business key has one hash key; the batch is already partitioned
        # by business key, so the anti join against stored keys shuffles only
        # the stored side.
        return "business_key"
    if target in SATELLITES:
        return SATELLITES[target].key
    return LINK_KEYS[target]


@dataclass
class VaultLoad:
    """One run of the vault load.

    ``sources`` maps raw table names to DataFrames with their declared
    columns; ``lookups`` maps lookup names to one-column DataFrames.
    ``on_written`` is called with each target name once it is committed.
    """

    store: TableStore
    sources: dict[str, DataFrame]
    load_ts: _dt.datetime | str
    as_of: _dt.date | str
    lookups: dict[str, DataFrame] = field(default_factory=dict)
    run_id: str | None = None
    parallelism: int = 8
    on_written: Callable[[str], None] | None = None
    # Also write the raw account and contact rows that staging rejects, with
    # their reasons, as the table ``rejected_source_rows`` beside the staging
    # tables (appended per run; not one of the vault's targets).
    quarantine: bool = True
    # Match order lines with every stored order link row, not only with those
    # of this run: for small loads whose lines belong to earlier orders.
    stored_orders: bool = False

    def __post_init__(self) -> None:
        if self.run_id is None:
            self.run_id = make_run_id(self.load_ts)
        self._hub_cache: dict[str, DataFrame] = {}

    # -- reading what is stored -------------------------------------------
    def hubs(self, names=None) -> dict[str, DataFrame]:
        """Stored hubs, read once: hubs are complete before any reader runs."""
        out = {}
        for name in HUBS if names is None else names:
            if name not in self._hub_cache:
                df = self.store.read(name)
                if df is None:
                    continue
                self._hub_cache[name] = df
            out[name] = self._hub_cache[name]
        return out

    # -- one target -------------------------------------------------------
    def batch(self, target: str) -> DataFrame:
        """The rows this run computes for a target, before any merge."""
        if target == "stg_accounts":
            return stg_accounts(self.sources["accounts"], self.load_ts)
        if target == "stg_contacts":
            return stg_contacts(self.sources["contacts"], self.load_ts)
        if target in HUBS:
            return hub_batch(target, self.sources[HUBS[target].source], self.load_ts)
        if target in SATELLITES:
            raw = self.sources[SATELLITES[target].source]
            return satellite_batch(
                target, raw, self.hubs(satellite_hubs(target)), self.lookups,
                self.load_ts, self.as_of,
            )
        order_link = None
        if target in LINK_DEPENDENCIES and not is_pair_link(target):
            orders = LINK_DEPENDENCIES[target]
            order_link = self.store.read(orders) if self.stored_orders else self.store.read_run(orders, self.run_id)
        hub_names = set(LINK_HUBS[target])
        if target in LINK_DEPENDENCIES and is_pair_link(target):
            hub_names |= set(LINK_HUBS[LINK_DEPENDENCIES[target]])
        return link_batch(
            target, self.sources, self.hubs(sorted(hub_names)), self.load_ts, self.as_of,
            order_link,
        )

    def load(self, target: str) -> bool:
        """Writes one target unless this run already has; True if written."""
        if target == QUARANTINE_TABLE:
            return self.write_quarantine()
        if self.store.committed(target, self.run_id):
            return False
        merge_into(
            self.store, target, self.batch(target), self.run_id, write_mode(target),
            target_key(target),
        )
        if self.on_written is not None:
            self.on_written(target)
        return True

    # -- the whole run ----------------------------------------------------
    def steps(self) -> list[list[str]]:
        return plan_targets(self.sources.keys(), self.lookups.keys())

    def write_quarantine(self) -> bool:
        """Appends this run's rejected account and contact rows, once per run."""
        if not (self.quarantine and {"accounts", "contacts"} <= set(self.sources)):
            return False
        rows = rejected_rows(self.sources["accounts"], self.sources["contacts"]).select(
            "*", timestamp_literal(self.load_ts).alias("load_date")
        )
        return merge_into(self.store, QUARANTINE_TABLE, rows, self.run_id, APPEND)

    def run(self) -> list[str]:
        """Loads every target in step order; returns the targets written."""
        written: list[str] = []
        self._hub_cache = {}
        for i, step in enumerate(self.steps()):
            if i == 0:
                step = step + [QUARANTINE_TABLE]
            if not step:
                continue
            if self.parallelism <= 1 or len(step) == 1:
                results = [self.load(t) for t in step]
            else:
                with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
                    results = list(pool.map(self.load, step))
            written.extend(
                t for t, done in zip(step, results) if done and t != QUARANTINE_TABLE
            )
        return written

    def targets(self) -> list[str]:
        return [t for step in self.steps() for t in step]


def table_of_rows(spark, rows: list[tuple], schema: list[tuple[str, str]]) -> DataFrame:
    """A small DataFrame of literal summary rows, built without Python workers."""
    structs = [
        F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, schema)]) for row in rows
    ]
    if not structs:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in schema])
    return spark.range(1).select(F.inline(F.array(*structs)))


def row_counts(store: TableStore, targets: list[str], parallelism: int = 8) -> DataFrame:
    """One row per target with its current row count.

    Each count is its own small job, answered from Parquet footers, and the
    jobs run concurrently; only the 27-odd numbers reach the driver.
    """
    def count(t: str) -> int:
        return store.read(t).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(count, targets))
    return table_of_rows(
        store.spark,
        list(zip(targets, counts)),
        [("table_name", "string"), ("rows", "bigint")],
    )


def row_counts_by_load_date(
    store: TableStore, targets: list[str], parallelism: int = 8
) -> DataFrame:
    """Row counts per target and ``load_date`` value (a few rows per target)."""
    def count(t: str) -> list[tuple]:
        grouped = store.read(t).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))
        return [(t, r["load_date"], r["rows"]) for r in grouped.collect()]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = [r for part in pool.map(count, targets) for r in part]
    return table_of_rows(
        store.spark,
        rows,
        [("table_name", "string"), ("load_date", "timestamp"), ("rows", "bigint")],
    )


def full_load(
    spark: SparkSession,
    store: TableStore,
    sources: dict[str, DataFrame],
    load_ts: _dt.datetime | str,
    as_of: _dt.date | str,
    lookups: dict[str, DataFrame],
    parallelism: int = 8,
) -> VaultLoad:
    """Runs one load and returns it, for reading its targets afterwards."""
    job = VaultLoad(store, sources, load_ts, as_of, lookups, parallelism=parallelism)
    job.run()
    return job
