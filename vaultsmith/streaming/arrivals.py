"""Row links whose parents may arrive after them.

A streamed row whose parents are not stored yet waits in a table beside the
link. Every later batch tries the waiting rows again, so the order of arrival
does not matter. Only rows that name all their parents wait. Of several rows
with one id, the first to be linked counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.keys import surrogate_key
from vaultsmith.functions.rules import nonblank
from vaultsmith.functions.text import trim_spaces
from vaultsmith.plans.links import LINK_DEPENDENCIES, LINK_HUBS, LINK_KEYS, LINK_SOURCES, ORDER_LINE_ROW_LINK, ROW_LINKS, row_link_batch
from vaultsmith.plans.vault import INSERT_NEW, merge_into
from vaultsmith.sources.catalog import conform
from vaultsmith.sources.scratch import stored
from vaultsmith.sources.store import SNAPSHOT, TableStore
from vaultsmith.streaming.loads import batch_run_id, now_text


def waiting_table(link: str) -> str:
    """The table of the raw rows that wait for parents of a row link."""
    return f"{link}_waiting"


def _columns(link: str) -> tuple[list[str], list[str]]:
    """The columns that make the key of a row link, and those that name parents."""
    if link == ORDER_LINE_ROW_LINK:
        return ["salesorderlineid"], ["salesorderid", "productid"]
    return list(ROW_LINKS[link].key_columns), [column for column, _, _ in ROW_LINKS[link].roles]


def link_arrivals(store: TableStore, link: str, rows: DataFrame | None, run_id: str) -> None:
    """Links new raw rows and those that waited, as far as their parents are stored; the rest wait.

    Known keys are never added again. The waiting rows are written first: if a
    run stops in between, its repetition finds the rows that waited before it.
    """
    if store.committed(link, run_id):
        return
    waiting, key = waiting_table(link), LINK_KEYS[link]
    before = store.read(waiting, exclude_run=run_id)
    if rows is None or before is not None:
        rows = before if rows is None else rows.unionByName(before)
    own, references = _columns(link)
    for column in {*own, *references}:
        rows = rows.where(nonblank(column))

    parents = {hub: store.read(hub) for hub in LINK_HUBS[link]}
    order_link = store.read(LINK_DEPENDENCIES[link]) if link in LINK_DEPENDENCIES else None
    complete = all(p is not None for p in parents.values()) and (order_link is not None or link not in LINK_DEPENDENCIES)
    if complete:
        found = stored(row_link_batch(link, {LINK_SOURCES[link]: rows}, parents, now_text(), order_link), "linked-arrivals")
        linked = found.select(F.col(key).alias("__key"))
        rows = rows.withColumn("__key", surrogate_key(*map(trim_spaces, own))).join(linked, "__key", "left_anti").drop("__key")
    if not store.committed(waiting, run_id):
        store.write(waiting, rows, run_id, SNAPSHOT)
    if complete:
        merge_into(store, link, found, run_id, INSERT_NEW, key)


def waiting_link_writer(store: TableStore, link: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds the links of each batch and of rows that waited."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        link_arrivals(store, link, conform(batch_df, LINK_SOURCES[link]), batch_run_id(batch_df, batch_id))

    return write
