"""Streaming jobs: hubs, links and satellites kept current from arriving files.

Each job streams one raw table from ``base_dir`` (files named
``<table>.parquet``, or any files matching ``file_glob``, in subfolders too
with ``recursive``) until every file present has been processed, then returns
the loaded table. Tables and the
stream checkpoint live below a fresh folder of the checkpoint root unless
``root`` is given; running again with the same ``root`` resumes from the
checkpoint and processes only new files.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from vaultsmith.jobs.common import DEFAULT_AS_OF, DEFAULT_LOAD_TS, read
from vaultsmith.operators.audit import run_id as make_run_id
from vaultsmith.plans.hubs import HUBS, hub_batch
from vaultsmith.plans.links import LINK_SOURCES, link_batch
from vaultsmith.plans.satellites import satellite_batch
from vaultsmith.session import fresh_folder
from vaultsmith.sources.catalog import source_path
from vaultsmith.sources.store import BATCH, TableStore
from vaultsmith.streaming.arrivals import link_arrivals, waiting_link_writer, waiting_table
from vaultsmith.streaming.loads import declared_schema, insert_only_writer, merge_writer, read_stream, start


def _store(spark: SparkSession, root: str | None, label: str) -> TableStore:
    return TableStore(spark, root or fresh_folder(spark, label))


def _stream(spark, base_dir, source_name, writer, store, name, file_glob=None, max_files=None, recursive=False) -> None:
    """Streams every file of a source that is present."""
    folder, path = base_dir, source_path(base_dir, source_name)
    if not file_glob:
        if store.is_folder(path):
            folder = path  # a table stored as part files
        else:
            file_glob = f"{source_name}.parquet"
    stream = read_stream(spark, folder, source_name, file_glob, max_files, recursive)
    query = start(stream, writer, f"{store.root}/_streams/{name}", name=None)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def _run(spark, base_dir, source_name, make_batch, write_with, store, name, file_glob, max_files, recursive=False):
    """Streams every file present and returns the table, empty if there was no row."""
    _stream(spark, base_dir, source_name, write_with(make_batch), store, name, file_glob, max_files, recursive)
    loaded = store.read(name)
    if loaded is None:
        return make_batch(spark.createDataFrame([], declared_schema(source_name)), DEFAULT_LOAD_TS)
    return loaded


def _preload(store: TableStore, tables: dict[str, DataFrame], load_ts) -> None:
    """Writes the tables a stream reads, once; a rerun finds them committed."""
    run = make_run_id(load_ts)
    for name, df in tables.items():
        if not store.committed(name, run):
            store.write(name, df, run, BATCH)


def hub_products_stream(
    spark: SparkSession,
    base_dir: str,
    root: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """The product hub loaded continuously from streamed product files."""
    store = _store(spark, root, "hub-products-stream")
    return _run(
        spark, base_dir, "products", lambda df, ts: hub_batch("hub_products", df, ts),
        lambda make_batch: insert_only_writer(store, "hub_products", "products", "hash_key", make_batch),
        store, "hub_products", file_glob, max_files_per_trigger, recursive,
    )


def link_salesorders_products_stream(
    spark: SparkSession,
    base_dir: str,
    root: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """The order-line row link loaded continuously, in whatever order its sources arrive.

    Customers, users, products, orders and order lines are all streams. An order
    or line whose parents have not arrived is kept, and linked by the run that
    brings them. ``file_glob`` and ``max_files_per_trigger`` apply to the lines.
    """
    store = _store(spark, root, "order-line-link-stream")

    def load_hub(hub: str) -> None:
        name = HUBS[hub].source
        writer = insert_only_writer(store, hub, name, "business_key", lambda df, ts: hub_batch(hub, df, ts))
        _stream(spark, base_dir, name, writer, store, hub, recursive=recursive)

    with ThreadPoolExecutor() as pool:
        list(pool.map(load_hub, ("hub_customers", "hub_users", "hub_products")))
    for link, glob, most in (("link_customers_users", None, None), ("link_salesorders_products", file_glob, max_files_per_trigger)):
        before = store.versions(waiting_table(link))
        _stream(spark, base_dir, LINK_SOURCES[link], waiting_link_writer(store, link), store, link, glob, most, recursive)
        if before and before == store.versions(waiting_table(link)):
            link_arrivals(store, link, None, f"retry{uuid.uuid4().hex}")  # no new rows, but perhaps new parents
    loaded = store.read("link_salesorders_products")
    if loaded is None:
        sources = {n: spark.createDataFrame([], declared_schema(n)) for n in ("customers", "users", "products", "sales_orders", "sales_order_lines")}
        hubs = {h: hub_batch(h, sources[HUBS[h].source], DEFAULT_LOAD_TS) for h in ("hub_customers", "hub_users", "hub_products")}
        orders = link_batch("link_customers_users", sources, hubs, DEFAULT_LOAD_TS, DEFAULT_AS_OF)
        return link_batch("link_salesorders_products", sources, hubs, DEFAULT_LOAD_TS, DEFAULT_AS_OF, orders)
    return loaded


def sat_contacts_stream(
    spark: SparkSession,
    base_dir: str,
    root: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    load_ts=DEFAULT_LOAD_TS,
    as_of=DEFAULT_AS_OF,
    recursive: bool = False,
) -> DataFrame:
    """The contact satellite kept current from streamed contacts.

    The accounts hub is loaded first; each streamed batch is filtered by the
    satellite's rules and merged on the contact id.
    """
    store = _store(spark, root, "sat-contacts-stream")
    _preload(store, {"hub_accounts": hub_batch("hub_accounts", read(spark, base_dir, "accounts"),
                                               load_ts)}, load_ts)
    hubs = {"hub_accounts": store.read("hub_accounts")}
    return _run(
        spark, base_dir, "contacts", lambda df, ts: satellite_batch("sat_contacts_details", df, hubs, {}, ts, as_of),
        lambda make_batch: merge_writer(store, "sat_contacts_details", "contacts", "contactid", make_batch),
        store, "sat_contacts_details", file_glob, max_files_per_trigger, recursive,
    )
