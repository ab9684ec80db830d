"""Shared parameters and readers of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultsmith.operators.audit import run_id
from vaultsmith.plans.hubs import HUBS, hub_batch
from vaultsmith.plans.vault import merge_into, target_key, write_mode
from vaultsmith.session import fresh_folder
from vaultsmith.sources.catalog import read_source, source_path
from vaultsmith.sources.store import TableStore

# The fixed clock of reproducible runs: every table of a run carries this
# load time, and date rules compare with this day.
DEFAULT_LOAD_TS = "2026-07-01 00:00:00"
DEFAULT_AS_OF = "2026-07-01"

# The twelve raw tables the CRM, sales, inventory and HR-review export delivers.
CORE_SOURCES = (
    "accounts",
    "contacts",
    "customers",
    "users",
    "products",
    "stock_locations",
    "inventory",
    "sales_orders",
    "sales_order_lines",
    "tasks",
    "employees",
    "performance_reviews",
)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table from ``base_dir``, with its declared columns."""
    return read_source(spark, source_path(base_dir, name), name)


def read_many(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {n: read(spark, base_dir, n) for n in names}


def hubs_from(
    sources: dict[str, DataFrame], names, load_ts=DEFAULT_LOAD_TS
) -> dict[str, DataFrame]:
    """Hub batches computed from the given sources, without storing them."""
    return {n: hub_batch(n, sources[HUBS[n].source], load_ts) for n in names}


def write_target(
    spark: SparkSession, name: str, batch: DataFrame, load_ts=DEFAULT_LOAD_TS, root: str | None = None
) -> DataFrame:
    """Merges a batch into its vault table and returns the stored table.

    The table lies below ``root``, or in a fresh folder of the checkpoint root.
    How rows are merged depends on the table: staging tables, pair links and
    satellites by their key, hubs by adding unseen keys, row links by appending.
    Repeating a run with the same ``load_ts`` writes nothing.
    """
    store = TableStore(spark, root or fresh_folder(spark, name.replace("_", "-")))
    merge_into(store, name, batch, run_id(load_ts), write_mode(name), target_key(name))
    return store.read(name)
