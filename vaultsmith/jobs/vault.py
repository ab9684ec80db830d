"""Whole-vault jobs: the full load and the reports that read its tables.

A full load writes every target below a folder of the checkpoint root. Jobs
that read the loaded vault in the same session share one completed load per
(source files as they are now, load time, as-of day). A load that did not complete is run
again on the same folder: it is restartable and skips committed targets.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsmith.jobs.common import CORE_SOURCES, DEFAULT_AS_OF, DEFAULT_LOAD_TS, read_many
from vaultsmith.jobs.hubs import (
    HUB_ACCOUNTS_SQL,
    HUB_CONTACTS_SQL,
    HUB_CUSTOMERS_SQL,
    HUB_EMPLOYEES_SQL,
    HUB_PRODUCTS_SQL,
    HUB_STOCKLOCATIONS_SQL,
    HUB_TASKS_SQL,
    HUB_USERS_SQL,
)
from vaultsmith.jobs.satellites import (
    SAT_ACCOUNTS_DETAILS_SQL,
    SAT_CONTACTS_DETAILS_SQL,
    SAT_CUSTOMERS_DETAILS_SQL,
    SAT_PRODUCTS_DETAILS_SQL,
    SAT_STOCKLOCATIONS_DETAILS_SQL,
    SAT_TASKS_DETAILS_SQL,
    SAT_USERS_DETAILS_SQL,
)
from vaultsmith.jobs.staging import STG_ACCOUNTS_SQL, STG_CONTACTS_SQL
from vaultsmith.plans import reports
from vaultsmith.plans.hubs import hub_for_source
from vaultsmith.plans.links import (
    LINK_DEPENDENCIES,
    LINK_KEYS,
    ORDER_LINE_PAIR_LINK,
    ORDER_LINE_ROW_LINK,
    PAIR_LINKS,
    ROW_LINKS,
)
from vaultsmith.plans.satellites import SATELLITES
from vaultsmith.plans.vault import VaultLoad, all_targets, needed_tables, row_counts
from vaultsmith.session import fresh_folder
from vaultsmith.sources.catalog import SOURCES, source_path
from vaultsmith.sources.lookups import default_lookups
from vaultsmith.sources.store import TableStore

# What a nightly delivery is known to lack: tables no export writes yet, and the user list.
NOT_DELIVERED = (
    "users", "authorized_providers", "benefit_enrollments", "benefit_plans", "compensations", "departments", "job_positions",
    "opportunities", "purchase_orders", "suppliers", "time_off_requests",
)

_loads: dict[tuple, VaultLoad] = {}
_roots: dict[tuple, str] = {}
_lock = threading.Lock()


def vault_load(
    spark: SparkSession,
    base_dir: str,
    load_ts=DEFAULT_LOAD_TS,
    as_of=DEFAULT_AS_OF,
    root: str | None = None,
    parallelism: int = 8,
) -> VaultLoad:
    """Loads (or finishes loading) the vault from the raw tables of ``base_dir``.

    With ``root`` the vault is written there; otherwise one folder below the
    checkpoint root is used per (folder, load time, as-of day) and session.
    """
    files = TableStore(spark, base_dir)
    state = tuple(files.file_state(source_path(base_dir, name)) for name in CORE_SOURCES)
    key = (spark.sparkContext.applicationId, base_dir, str(load_ts), str(as_of), state)
    with _lock:
        done = _loads.get(key)
        if done is not None and root in (None, done.store.root):
            return done
        root = root or _roots.get(key) or fresh_folder(spark, "vault")
        _roots[key] = root
        job = VaultLoad(
            TableStore(spark, root),
            read_many(spark, base_dir, CORE_SOURCES),
            load_ts,
            as_of,
            default_lookups(spark),
            parallelism=parallelism,
        )
        job.run()
        _loads[key] = job
    return job


def vault_full_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the first load of the whole vault; one row per target with its row count."""
    job = vault_load(spark, base_dir)
    return row_counts(job.store, job.targets())


def vault_load_partial_delivery(
    spark: SparkSession, base_dir: str, missing=NOT_DELIVERED, load_ts=DEFAULT_LOAD_TS, as_of=DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Loads every target whose sources arrived; the others keep their stored rows.

    Tables named in ``missing`` are not read. One row per target: the tables it
    lacks, and its row count if it lacks none.
    """
    arrived = [name for name in SOURCES if name not in missing]
    store = TableStore(spark, root or fresh_folder(spark, "vault"))
    job = VaultLoad(store, read_many(spark, base_dir, arrived), load_ts, as_of, default_lookups(spark))
    job.run()
    lacking = {target: sorted(needed_tables(target) & set(missing)) for target in all_targets()}
    loaded = row_counts(store, [t for t, lacks in lacking.items() if not lacks])
    complete = loaded.select("table_name", F.array().cast("array<string>").alias("missing_sources"), "rows")
    held_back = [F.struct(F.lit(t).alias("table_name"), F.array(*map(F.lit, lacks)).alias("missing_sources"), F.lit(None).cast("bigint").alias("rows")) for t, lacks in lacking.items() if lacks]
    return complete.union(spark.range(1).select(F.inline(F.array(*held_back)))) if held_back else complete


def link_parents(targets: list[str]) -> dict[tuple[str, str], tuple[str, str]]:
    """(link, role column) -> (parent table, parent key column) for loaded links."""
    out: dict[tuple[str, str], tuple[str, str]] = {}
    for name in targets:
        if name in PAIR_LINKS:
            for _, role, hub in PAIR_LINKS[name].roles:
                out[(name, f"{role}_hashkey")] = (hub, "hash_key")
        elif name in ROW_LINKS:
            for _, role, hub in ROW_LINKS[name].roles:
                out[(name, f"{role}_hashkey")] = (hub, "hash_key")
        elif name in (ORDER_LINE_PAIR_LINK, ORDER_LINE_ROW_LINK):
            dep = LINK_DEPENDENCIES[name]
            out[(name, "salesorder_hashkey")] = (dep, LINK_KEYS[dep])
            out[(name, "product_hashkey")] = ("hub_products", "hash_key")
    return out


def link_orphan_hash_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded link and role, link rows whose hash key its parent lacks."""
    job = vault_load(spark, base_dir)
    parents = link_parents(job.targets())
    names = {n for pair in parents.items() for n in (pair[0][0], pair[1][0])}
    tables = {n: job.store.read(n) for n in names}
    return reports.link_orphan_hash_keys(
        tables, {k: (tables[p], col) for k, (p, col) in parents.items()}
    )


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: rows read, usable ids, distinct ids, and hub and satellite rows."""
    job = vault_load(spark, base_dir)
    loaded = set(job.targets())
    hubs = {}
    sats = {}
    for name in CORE_SOURCES:
        h = hub_for_source(name)
        if h in loaded:
            hubs[name] = job.store.read(h)
        for s, d in SATELLITES.items():
            if d.source == name and s in loaded:
                sats[name] = job.store.read(s)
    return reports.load_reconciliation(job.sources, hubs, sats)


# The full load's targets and the reference statement of each.
TARGET_SQL = {
    "stg_accounts": STG_ACCOUNTS_SQL,
    "stg_contacts": STG_CONTACTS_SQL,
    "hub_accounts": HUB_ACCOUNTS_SQL,
    "hub_contacts": HUB_CONTACTS_SQL,
    "hub_customers": HUB_CUSTOMERS_SQL,
    "hub_users": HUB_USERS_SQL,
    "hub_products": HUB_PRODUCTS_SQL,
    "hub_stocklocations": HUB_STOCKLOCATIONS_SQL,
    "hub_tasks": HUB_TASKS_SQL,
    "hub_employees": HUB_EMPLOYEES_SQL,
    "sat_accounts_details": SAT_ACCOUNTS_DETAILS_SQL,
    "sat_contacts_details": SAT_CONTACTS_DETAILS_SQL,
    "sat_customers_details": SAT_CUSTOMERS_DETAILS_SQL,
    "sat_products_details": SAT_PRODUCTS_DETAILS_SQL,
    "sat_stocklocations_details": SAT_STOCKLOCATIONS_DETAILS_SQL,
    "sat_tasks_details": SAT_TASKS_DETAILS_SQL,
    "sat_users_details": SAT_USERS_DETAILS_SQL,
}

# Row counts of every target of a first load.
VAULT_FULL_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) AS t_{i}"
    for i, (t, sql) in enumerate(TARGET_SQL.items())
)

# Rows read, usable ids and distinct ids per source, with the row counts of
# the hub and satellite loaded from it (null where there is none).
LOAD_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE {key} IS NOT NULL AND trim({key}, ' ') <> '') AS BIGINT)
         AS rows_with_id,
       CAST(count(DISTINCT CASE WHEN {key} IS NOT NULL AND trim({key}, ' ') <> ''
                                THEN trim({key}, ' ') END) AS BIGINT) AS distinct_ids,
       {f"(SELECT CAST(count(*) AS BIGINT) FROM ({TARGET_SQL[hub]}))" if hub else "CAST(NULL AS BIGINT)"}
         AS hub_rows,
       {f"(SELECT CAST(count(*) AS BIGINT) FROM ({TARGET_SQL[sat]}))" if sat else "CAST(NULL AS BIGINT)"}
         AS sat_rows
FROM {name}"""
    for name, key, hub, sat in [
        ("accounts", "accountid", "hub_accounts", "sat_accounts_details"),
        ("contacts", "contactid", "hub_contacts", "sat_contacts_details"),
        ("customers", "customerid", "hub_customers", "sat_customers_details"),
        ("users", "userid", "hub_users", "sat_users_details"),
        ("products", "productid", "hub_products", "sat_products_details"),
        ("stock_locations", "locationid", "hub_stocklocations", "sat_stocklocations_details"),
        ("inventory", "inventoryid", None, None),
        ("sales_orders", "salesorderid", None, None),
        ("sales_order_lines", "salesorderlineid", None, None),
        ("tasks", "taskid", "hub_tasks", "sat_tasks_details"),
        ("employees", "employeeid", "hub_employees", None),
        ("performance_reviews", "reviewid", None, None),
    ]
)

__all__ = [
    "LINK_ORPHAN_HASH_KEYS_SQL",
    "LOAD_RECONCILIATION_SQL",
    "VAULT_FULL_LOAD_SQL",
    "link_orphan_hash_keys",
    "load_reconciliation",
    "vault_full_load",
    "vault_load",
]


def _orphan_sql() -> str:
    roles = []
    for name in TARGET_SQL:
        if name in PAIR_LINKS:
            roles += [(name, f"{r}_hashkey", h, "hash_key") for _, r, h in PAIR_LINKS[name].roles]
        elif name in ROW_LINKS:
            roles += [(name, f"{r}_hashkey", h, "hash_key") for _, r, h in ROW_LINKS[name].roles]
        elif name in (ORDER_LINE_PAIR_LINK, ORDER_LINE_ROW_LINK):
            dep = LINK_DEPENDENCIES[name]
            roles += [(name, "salesorder_hashkey", dep, LINK_KEYS[dep]),
                      (name, "product_hashkey", "hub_products", "hash_key")]
    return "\nUNION ALL\n".join(
        f"SELECT '{link}' AS link_table, '{col}' AS role_column, CAST(count(*) AS BIGINT) AS orphans "
        f"FROM ({TARGET_SQL[link]}) AS l WHERE l.{col} IS NULL OR l.{col} NOT IN "
        f"(SELECT p.{pcol} FROM ({TARGET_SQL[parent]}) AS p)"
        for link, col, parent, pcol in roles
    )


# Per link and role column, link rows whose hash key the parent lacks.
LINK_ORPHAN_HASH_KEYS_SQL = _orphan_sql()
