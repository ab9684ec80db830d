"""Reports on the raw sources and on what the vault keeps of them.

Every report is an aggregate whose hot keys are reduced map-side before any
shuffle: counts per value are taken first, and only distinct values meet a
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.rules import (
    declared_email,
    looks_like_email,
    nonblank,
    one_of,
    valid_email,
)
from vaultsmith.functions.text import trim_spaces
from vaultsmith.operators.checks import union_all
from vaultsmith.plans.staging import ACCOUNT_TYPES
from vaultsmith.sources.catalog import source

# (child table, child column, parent table) of every foreign key the raw
# sources carry; the parent side is always the parent's own id.
SOURCE_RELATIONS = (
    ("contacts", "accountid", "accounts"),
    ("accounts", "ownerid", "users"),
    ("contacts", "ownerid", "users"),
    ("tasks", "ownerid", "users"),
    ("sales_orders", "salespersonid", "users"),
    ("sales_orders", "customerid", "customers"),
    ("sales_order_lines", "salesorderid", "sales_orders"),
    ("sales_order_lines", "productid", "products"),
    ("inventory", "productid", "products"),
    ("inventory", "locationid", "stock_locations"),
    ("employees", "managerid", "employees"),
    ("performance_reviews", "employeeid", "employees"),
    ("performance_reviews", "reviewerid", "employees"),
)

# Sources that carry an email column.
EMAIL_SOURCES = ("contacts", "customers", "users", "employees")


# -- the roster -------------------------------------------------------------
def account_contact_roster(link_rows: DataFrame) -> DataFrame:
    """Business keys and hash keys of every contact-account row link.

    ``link_rows`` is the contact-account row link with its source ids; each
    link key stands for one (contact id, account id) pair.
    """
    return link_rows.select(
        "accountid", "contactid", "account_hashkey", "contact_hashkey"
    ).distinct()


# -- rejected rows ----------------------------------------------------------
def _reasons(pairs: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def account_reasons() -> Column:
    """Why a raw account fails staging, in rule order; empty if it passes."""
    return _reasons(
        [
            ("id_blank", ~F.coalesce(nonblank("accountid"), F.lit(False))),
            ("phone_blank", ~F.coalesce(nonblank("phone"), F.lit(False))),
            (
                "type_not_allowed",
                ~F.coalesce(one_of(trim_spaces("accounttype"), ACCOUNT_TYPES), F.lit(False)),
            ),
            (
                "revenue_not_positive",
                F.col("annualrevenue").isNotNull() & (F.col("annualrevenue") <= 0),
            ),
        ]
    )


def contact_reasons() -> Column:
    """Why a raw contact fails staging, in rule order; empty if it passes."""
    email_ok = F.coalesce(nonblank("email"), F.lit(False))
    return _reasons(
        [
            ("id_blank", ~F.coalesce(nonblank("contactid"), F.lit(False))),
            ("account_blank", ~F.coalesce(nonblank("accountid"), F.lit(False))),
            ("email_blank", ~email_ok),
            ("email_malformed", email_ok & ~F.coalesce(looks_like_email("email"), F.lit(False))),
        ]
    )


def rejected_rows(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every raw account and contact row that staging drops, with reasons."""
    parts = []
    for name, df, reasons in (
        ("accounts", accounts, account_reasons()),
        ("contacts", contacts, contact_reasons()),
    ):
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.col(source(name).id_column).alias("source_id"),
                reasons.alias("reasons"),
            ).where(F.size("reasons") > 0)
        )
    return union_all(parts)


# -- source profiles --------------------------------------------------------
def source_id_profile(name: str, raw: DataFrame) -> DataFrame:
    """Rows read, rows with a usable id and distinct ids of one source."""
    id_col = source(name).id_column
    usable = nonblank(id_col)
    return raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_read"),
        F.count_if(usable).cast("bigint").alias("rows_with_id"),
        F.count_distinct(F.when(usable, trim_spaces(id_col))).cast("bigint").alias(
            "distinct_ids"
        ),
    ).select(F.lit(name).alias("table_name"), "*")


def load_reconciliation(
    sources: dict[str, DataFrame],
    hub_tables: dict[str, DataFrame],
    sat_tables: dict[str, DataFrame],
) -> DataFrame:
    """Per source: rows read, usable ids, distinct ids, hub and satellite rows.

    ``hub_tables`` and ``sat_tables`` map a source name to the table loaded
    from it; a source missing from either gets a null count.
    """
    parts = []
    measures = ("rows_read", "rows_with_id", "distinct_ids", "hub_rows", "sat_rows")
    for name, raw in sources.items():
        parts.append(source_id_profile(name, raw))
        for label, tables in (("hub_rows", hub_tables), ("sat_rows", sat_tables)):
            if name in tables:
                parts.append(tables[name].agg(F.count("*").alias(label)).select(F.lit(name).alias("table_name"), label))
    parts = [p.select("table_name", *(F.col(m) if m in p.columns else F.lit(None).cast("bigint").alias(m) for m in measures)) for p in parts]
    return union_all(parts).groupBy("table_name").agg(*(F.max(m).alias(m) for m in measures))


def duplicate_keys(name: str, raw: DataFrame) -> DataFrame:
    """Trimmed ids on two or more raw rows, with row and distinct-row counts.

    Rows are counted by id and a hash of all their columns (nulls equal), then
    by id. That scans the table once and shuffles narrow rows only, and an id
    with many different rows is spread over many tasks.
    """
    row = F.md5(F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}))
    rows = raw.where(nonblank(source(name).id_column)).select(trim_spaces(source(name).id_column).alias("id"), row.alias("row"))
    equal = rows.groupBy("id", "row").agg(F.count("*").alias("rows"))
    counted = equal.groupBy("id").agg(F.sum("rows").alias("rows"), F.count("*").alias("distinct_rows")).where("rows >= 2")
    return counted.select(F.lit(name).alias("table_name"), "id", "rows", "distinct_rows")


def orphan_references(
    child_name: str, child: DataFrame, column: str, parent_name: str, parent: DataFrame
) -> DataFrame:
    """Child rows whose trimmed nonblank reference is no id of the parent.

    References are counted per value first, so a hot value becomes one row
    before it meets the parent's ids in an anti join.
    """
    refs = (
        child.where(nonblank(column))
        .groupBy(trim_spaces(column).alias("ref"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pid = source(parent_name).id_column
    ids = parent.where(nonblank(pid)).select(trim_spaces(pid).alias("ref")).distinct()
    missing = refs.join(ids, on="ref", how="left_anti")
    return missing.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
    ).select(
        F.lit(child_name).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(parent_name).alias("parent_table"),
        "orphan_rows",
        "orphan_values",
    )


def source_orphan_references(sources: dict[str, DataFrame]) -> DataFrame:
    parts = [
        orphan_references(c, sources[c], col, p, sources[p])
        for c, col, p in SOURCE_RELATIONS
        if c in sources and p in sources
    ]
    return union_all(parts)


def email_rules(name: str, raw: DataFrame) -> DataFrame:
    """How many emails of one source pass the loose, strict and declared rules."""
    e = trim_spaces("email")
    ok = nonblank("email")
    return raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(ok).cast("bigint").alias("nonblank"),
        F.count_if(ok & looks_like_email(e)).cast("bigint").alias("loose_pass"),
        F.count_if(ok & valid_email(e)).cast("bigint").alias("strict_pass"),
        F.count_if(ok & declared_email(e)).cast("bigint").alias("declared_pass"),
    ).select(F.lit(name).alias("table_name"), "*")


def email_rule_report(sources: dict[str, DataFrame]) -> DataFrame:
    return union_all([email_rules(n, sources[n]) for n in EMAIL_SOURCES if n in sources])


def link_orphan_hash_keys(
    links: dict[str, DataFrame], parents: dict[tuple[str, str], tuple[DataFrame, str]]
) -> DataFrame:
    """Per link and role column, link rows whose hash key the parent lacks.

    ``parents`` maps (link, role column) to (parent table, parent key column).
    Role values are counted per value first, then anti-joined to the parent.
    """
    parts = []
    for (link, role), (parent, pkey) in parents.items():
        vals = links[link].groupBy(F.col(role).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        keys = parent.select(F.col(pkey).alias("v")).distinct()
        missing = vals.join(keys, on="v", how="left_anti")
        parts.append(
            missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphans")).select(
                F.lit(link).alias("link_table"), F.lit(role).alias("role_column"), "orphans"
            )
        )
    return union_all(parts)


__all__ = [
    "account_contact_roster",
    "duplicate_keys",
    "email_rule_report",
    "link_orphan_hash_keys",
    "load_reconciliation",
    "rejected_rows",
    "source_orphan_references",
]
