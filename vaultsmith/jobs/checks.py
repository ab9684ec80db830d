"""Check-suite jobs: declared data checks on the loaded vault, as failure counts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsmith.jobs.common import DEFAULT_AS_OF, DEFAULT_LOAD_TS, read, read_many
from vaultsmith.plans.hubs import HUBS
from vaultsmith.plans.links import LINK_HUBS, LINK_SOURCES
from vaultsmith.plans.vault import VaultLoad
from vaultsmith.session import fresh_folder
from vaultsmith.sources.catalog import source, source_path
from vaultsmith.sources.store import TableStore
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
from vaultsmith.jobs.satellites import SAT_LEADS_DETAILS_SQL, SAT_PRODUCTCATEGORIES_DETAILS_SQL
from vaultsmith.jobs.staging import STG_ACCOUNTS_SQL, STG_CONTACTS_SQL
from vaultsmith.jobs.vault import vault_load
from vaultsmith.plans import checks as plan
from vaultsmith.sources.store import SNAPSHOT
from vaultsmith.plans.links import (
    LINK_DEPENDENCIES,
    ORDER_LINE_ROW_LINK,
    ROW_LINKS,
    row_link_with_ids,
)


def _loaded(spark: SparkSession, base_dir: str, wanted):
    """The loaded vault's tables whose names pass ``wanted``."""
    job = vault_load(spark, base_dir)
    return job, {t: job.store.read(t) for t in job.targets() if wanted(t)}


def checks_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten declared checks of the two staging tables, as failure counts."""
    _, tables = _loaded(spark, base_dir, lambda t: t.startswith("stg_"))
    return plan.checks_staging(tables)


def checks_hubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Not-null and unique business keys of every loaded hub."""
    _, tables = _loaded(spark, base_dir, lambda t: t.startswith("hub_"))
    return plan.checks_hubs(tables)


def checks_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique, not-null and relationship checks of the row links, by source id.

    Each row link is rebuilt with its source ids (before one row per key is
    chosen) and written once beside the vault as ``<link>_with_ids``; the
    checks then scan that table instead of recomputing its joins per check.
    """
    row_links = set(ROW_LINKS) | {ORDER_LINE_ROW_LINK}
    job, tables = _loaded(spark, base_dir, lambda t: t.startswith("hub_") or t in row_links)
    return plan.checks_links({**tables, **row_links_with_ids(job, tables)})


def checks_every_link(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checks of all eight checked row links. A source without a table counts as empty."""
    links = [n for n in (*ROW_LINKS, ORDER_LINE_ROW_LINK) if n != "link_contacts_accounts"]
    hubs = sorted({h for n in links for h in LINK_HUBS[n]})
    files = TableStore(spark, base_dir)

    def rows(name: str) -> DataFrame:
        if files.file_state(source_path(base_dir, name)):
            return read(spark, base_dir, name)
        return spark.range(0).select(*(F.lit(None).cast(t).alias(c) for c, t in source(name).all_columns))

    sources = {n: rows(n) for n in sorted({HUBS[h].source for h in hubs} | {LINK_SOURCES[n] for n in links})}
    job = VaultLoad(TableStore(spark, fresh_folder(spark, "link-checks")), sources, DEFAULT_LOAD_TS, DEFAULT_AS_OF)
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(job.load, hubs))
        list(pool.map(job.load, [n for n in links if n not in LINK_DEPENDENCIES]))
    job.load(ORDER_LINE_ROW_LINK)
    tables = {t: job.store.read(t) for t in (*hubs, *links)}
    return plan.checks_links({**tables, **row_links_with_ids(job, tables)})


def row_links_with_ids(job, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The loaded row links rebuilt with their source ids, each written once
    beside the vault (as ``<link>_with_ids``) and read back.

    ``tables`` holds the loaded hubs and row links; the order-line link is
    rebuilt against the order link of the same run.
    """
    hubs = {t: df for t, df in tables.items() if t.startswith("hub_")}
    names = [n for n in tables if n in ROW_LINKS or n == ORDER_LINE_ROW_LINK]

    def write(name: str) -> DataFrame:
        table = f"{name}_with_ids"
        if not job.store.committed(table, job.run_id):
            order_link = tables.get(LINK_DEPENDENCIES.get(name, ""))
            rows = row_link_with_ids(name, job.sources, hubs, order_link)
            job.store.write(table, rows, job.run_id, SNAPSHOT)
        return job.store.read(table)

    # The links are independent: write them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
        return dict(zip(names, pool.map(write, names)))


def checks_satellites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared checks of every satellite whose source is delivered, as failure counts.

    Leads and product categories are not part of the nightly load, so their
    hubs and satellites are written beside it.
    """
    job, tables = _loaded(
        spark,
        base_dir,
        lambda t: t.startswith(("sat_", "hub_")) or t == "stg_accounts",
    )
    more = VaultLoad(job.store, read_many(spark, base_dir, ["leads", "product_categories"]), job.load_ts, job.as_of, job.lookups)
    for target in ("hub_leads", "hub_productcategories", "sat_leads_details", "sat_productcategories_details"):
        more.load(target)
        tables[target] = more.store.read(target)
    return plan.checks_satellites(tables)


CHECKS_STAGING_SQL = """
WITH sa AS ({stg_accounts}), sc AS ({stg_contacts})
SELECT 'stg_accounts' AS table_name, 'accountid' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE accountid IS NULL) AS BIGINT) AS failures FROM sa
UNION ALL
SELECT 'stg_accounts', 'accountid', 'unique', CAST(count(*) AS BIGINT)
FROM (SELECT accountid FROM sa WHERE accountid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'stg_accounts', 'accounttype', 'accepted_values', CAST(count(DISTINCT accounttype) AS BIGINT)
FROM sa WHERE accounttype IS NOT NULL
  AND accounttype NOT IN ('Corporate Customer', 'Individual Customer')
UNION ALL
SELECT 'stg_accounts', 'annualrevenue', 'relationships', CAST(count(*) AS BIGINT)
FROM sa WHERE annualrevenue IS NOT NULL
  AND CAST(annualrevenue AS VARCHAR) NOT IN (SELECT accountid FROM sa WHERE accountid IS NOT NULL)
UNION ALL
SELECT 'stg_accounts', 'annualrevenue', 'greater_than',
       CAST(count(*) FILTER (WHERE annualrevenue <= 0) AS BIGINT) FROM sa
UNION ALL
SELECT 'stg_contacts', 'contactid', 'not_null',
       CAST(count(*) FILTER (WHERE contactid IS NULL) AS BIGINT) FROM sc
UNION ALL
SELECT 'stg_contacts', 'email', 'not_null',
       CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) FROM sc
UNION ALL
SELECT 'stg_contacts', 'accountid', 'not_null',
       CAST(count(*) FILTER (WHERE accountid IS NULL) AS BIGINT) FROM sc
UNION ALL
SELECT 'stg_contacts', 'contactid', 'unique', CAST(count(*) AS BIGINT)
FROM (SELECT contactid FROM sc WHERE contactid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'stg_contacts', 'accountid', 'relationships', CAST(count(*) AS BIGINT)
FROM sc WHERE accountid IS NOT NULL
  AND accountid NOT IN (SELECT accountid FROM sa WHERE accountid IS NOT NULL)
""".format(stg_accounts=STG_ACCOUNTS_SQL, stg_contacts=STG_CONTACTS_SQL)

# The hub checks: not-null and unique business keys of the eight hubs.
CHECKS_HUBS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{h}' AS table_name, 'business_key' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE business_key IS NULL) AS BIGINT) AS failures FROM ({sql})
UNION ALL
SELECT '{h}', 'business_key', 'unique', CAST(count(*) AS BIGINT)
FROM (SELECT business_key FROM ({sql}) WHERE business_key IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1)"""
    for h, sql in [
        ("hub_accounts", HUB_ACCOUNTS_SQL),
        ("hub_contacts", HUB_CONTACTS_SQL),
        ("hub_customers", HUB_CUSTOMERS_SQL),
        ("hub_users", HUB_USERS_SQL),
        ("hub_products", HUB_PRODUCTS_SQL),
        ("hub_stocklocations", HUB_STOCKLOCATIONS_SQL),
        ("hub_tasks", HUB_TASKS_SQL),
        ("hub_employees", HUB_EMPLOYEES_SQL),
    ]
)


def _check_sql(check, frames: dict[str, str]) -> str:
    """One declared check as a DuckDB statement over the reference statements."""
    t = f"({frames[check.reads]})"
    c = check.column
    if check.kind == "not_null":
        agg, source = f"count(*) FILTER (WHERE {c} IS NULL)", t
    elif check.kind == "unique":
        agg = "count(*)"
        source = f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    elif check.kind == "accepted_values":
        values = ", ".join(f"'{v}'" for v in check.values)
        agg = f"count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))"
        source = t
    elif check.kind == "relationships":
        parent = f"(SELECT {check.parent_column} FROM ({frames[check.parent]}) " \
                 f"WHERE {check.parent_column} IS NOT NULL)"
        agg = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {parent})"
        source = t
    elif check.kind == "pattern":
        agg = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT "
               f"regexp_full_match(CAST({c} AS VARCHAR), '{check.pattern}'))")
        source = t
    elif check.kind == "expression":
        agg, source = f"count(*) FILTER (WHERE NOT ({check.expr}))", t
    else:
        raise ValueError(check.kind)
    return (
        f"SELECT '{check.table}' AS table_name, '{c}' AS column_name, "
        f"'{check.check_name}' AS check_name, CAST({agg} AS BIGINT) AS failures FROM {source}"
    )


def _satellite_checks_sql() -> str:
    from vaultsmith.jobs.vault import TARGET_SQL

    frames = {
        **TARGET_SQL,
        "sat_leads_details": SAT_LEADS_DETAILS_SQL,
        "sat_productcategories_details": SAT_PRODUCTCATEGORIES_DETAILS_SQL,
        "hub_leads": "SELECT DISTINCT trim(leadid, ' ') AS business_key FROM leads WHERE trim(leadid, ' ') <> ''",
        "hub_productcategories": "SELECT DISTINCT trim(categoryid, ' ') AS business_key FROM product_categories WHERE trim(categoryid, ' ') <> ''",
    }
    frames["sat_accounts_details_staged"] = (
        f"SELECT * FROM ({TARGET_SQL['stg_accounts']}) WHERE accountid IN "
        f"(SELECT accountid FROM ({TARGET_SQL['sat_accounts_details']}))"
    )
    checks = plan.satellite_checks(set(frames) - {"sat_accounts_details_staged"})
    return "\nUNION ALL\n".join(_check_sql(c, frames) for c in checks)


# The declared satellite checks over the reference statements of the loaded tables.
CHECKS_SATELLITES_SQL = _satellite_checks_sql()


def _link_checks_sql() -> str:
    from vaultsmith.jobs.vault import TARGET_SQL

    def nb(c):
        return f"{c} IS NOT NULL AND trim({c}, ' ') <> ''"

    def hub(name):
        return f"(SELECT business_key FROM ({TARGET_SQL[name]}))"

    orders = (
        f"SELECT trim(salesorderid, ' ') AS salesorderid, trim(customerid, ' ') AS customerid, "
        f"trim(salespersonid, ' ') AS salespersonid FROM sales_orders WHERE {nb('salesorderid')} "
        f"AND trim(customerid, ' ') IN {hub('hub_customers')} "
        f"AND trim(salespersonid, ' ') IN {hub('hub_users')}"
    )
    frames = {
        **TARGET_SQL,
    }
    checks = plan.link_checks(set(frames))
    return "\nUNION ALL\n".join(_check_sql(c, frames) for c in checks)


# The declared row-link checks over reference statements of the links with ids.
CHECKS_LINKS_SQL = _link_checks_sql()
