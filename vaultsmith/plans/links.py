"""The eighteen links: nine relationships, each at two grains.

**Pair links** read the raw rows and match their ids *untrimmed* against hub
keys, so a padded id finds no hub row. They apply business rules and are
keyed by the hash of their role hash keys, one row per relationship.

**Row links** read staged (trimmed) rows, apply no business rules, and are
keyed by a hash of the source row's id, one row per source id.

Each builder takes the raw sources and the hubs as DataFrames; whether the
hubs are fresh batches or stored tables is up to the caller.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.keys import hash_key, link_hash
from vaultsmith.functions.rules import (
    at_most,
    non_negative,
    not_future,
    one_of,
    positive,
    present,
    valid_period,
)
from vaultsmith.functions.text import trim_spaces
from vaultsmith.operators.audit import stamp
from vaultsmith.operators.dedup import one_per_key
from vaultsmith.operators.links import (
    Role,
    pair_link,
    pair_link_keys,
    pairs_through,
    resolve,
    row_link,
    row_link_rows,
)
from vaultsmith.plans.staging import passing_contacts, staged
from vaultsmith.sources.catalog import source

# Coverage levels a benefit enrollment link accepts, compared untrimmed.
COVERAGE_LEVELS = ("Individual", "Family", "Spouse")


def _all_present(*cols: str) -> Column:
    cond = present(cols[0])
    for c in cols[1:]:
        cond = cond & present(c)
    return cond


@dataclass(frozen=True)
class PairLinkDef:
    name: str
    source: str
    rule: Callable[[_dt.date | str], Column]
    # (input column, role name, hub name)
    roles: tuple[tuple[str, str, str], ...]

    @property
    def record_source(self) -> str:
        return source(self.source).record_source


@dataclass(frozen=True)
class RowLinkDef:
    name: str
    source: str
    key: str
    key_columns: tuple[str, ...]
    # (input column, role name, hub name)
    roles: tuple[tuple[str, str, str], ...]

    @property
    def record_source(self) -> str:
        return source(self.source).record_source


PAIR_LINKS: dict[str, PairLinkDef] = {
    d.name: d
    for d in [
        PairLinkDef(
            "link_contact_account",
            "contacts",
            lambda as_of: _all_present("contactid", "accountid"),
            (("contactid", "contact", "hub_contacts"), ("accountid", "account", "hub_accounts")),
        ),
        PairLinkDef(
            "link_customer_user",
            "sales_orders",
            lambda as_of: _all_present("salesorderid", "customerid", "salespersonid")
            & positive("totalamount"),
            (("customerid", "customer", "hub_customers"), ("salespersonid", "user", "hub_users")),
        ),
        PairLinkDef(
            "link_employee_benefitplan",
            "benefit_enrollments",
            lambda as_of: _all_present("enrollmentid", "employeeid", "benefitplanid")
            & one_of("coveragelevel", COVERAGE_LEVELS),
            (
                ("employeeid", "employee", "hub_employees"),
                ("benefitplanid", "benefitplan", "hub_benefitplans"),
            ),
        ),
        PairLinkDef(
            "link_employee_jobposition_department",
            "job_histories",
            lambda as_of: _all_present("jobhistoryid", "employeeid", "jobid")
            & valid_period("startdate", "enddate"),
            (
                ("employeeid", "employee", "hub_employees"),
                ("jobid", "jobposition", "hub_jobpositions"),
                ("departmentid", "department", "hub_departments"),
            ),
        ),
        PairLinkDef(
            "link_employee_payroll",
            "payrolls",
            lambda as_of: _all_present("payrollid", "employeeid")
            & positive("grosspay")
            & positive("netpay")
            & at_most("netpay", "grosspay"),
            (("employeeid", "employee", "hub_employees"),),
        ),
        PairLinkDef(
            "link_employee_timeoffrequests",
            "time_off_requests",
            lambda as_of: _all_present("requestid", "employeeid", "timeofftype")
            & valid_period("startdate", "enddate"),
            (("employeeid", "employee", "hub_employees"),),
        ),
        PairLinkDef(
            "link_performance_reviews",
            "performance_reviews",
            lambda as_of: _all_present("reviewid", "employeeid", "reviewerid")
            & not_future("reviewperiodend", as_of),
            (
                ("employeeid", "employee", "hub_employees"),
                ("reviewerid", "reviewer", "hub_employees"),
            ),
        ),
        PairLinkDef(
            "link_product_stocklocation",
            "inventory",
            lambda as_of: _all_present("inventoryid", "productid", "locationid")
            & non_negative("quantityonhand")
            & non_negative("quantityreserved")
            & at_most("quantityreserved", "quantityonhand"),
            (
                ("productid", "product", "hub_products"),
                ("locationid", "stocklocation", "hub_stocklocations"),
            ),
        ),
    ]
}

# Order lines link to the customer-salesperson link of their order.
ORDER_LINE_PAIR_LINK = "link_salesorder_product"
ORDER_LINE_ROW_LINK = "link_salesorders_products"

ROW_LINKS: dict[str, RowLinkDef] = {
    d.name: d
    for d in [
        RowLinkDef(
            "link_contacts_accounts",
            "contacts",
            "link_contactaccounts_hashkey",
            ("contactid", "accountid"),
            (("contactid", "contact", "hub_contacts"), ("accountid", "account", "hub_accounts")),
        ),
        RowLinkDef(
            "link_customers_users",
            "sales_orders",
            "link_salesorders_hashkey",
            ("salesorderid",),
            (("customerid", "customer", "hub_customers"), ("salespersonid", "user", "hub_users")),
        ),
        RowLinkDef(
            "link_employees_benefitplans",
            "benefit_enrollments",
            "link_benefitenrollments_hashkey",
            ("enrollmentid",),
            (
                ("employeeid", "employee", "hub_employees"),
                ("benefitplanid", "benefitplan", "hub_benefitplans"),
            ),
        ),
        RowLinkDef(
            "link_employees_jobpositions_departments",
            "job_histories",
            "link_jobhistories_hashkey",
            ("jobhistoryid",),
            (
                ("employeeid", "employee", "hub_employees"),
                ("jobid", "jobposition", "hub_jobpositions"),
                ("departmentid", "department", "hub_departments"),
            ),
        ),
        RowLinkDef(
            "link_employees_payrolls",
            "payrolls",
            "link_payrolls_hashkey",
            ("payrollid",),
            (("employeeid", "employee", "hub_employees"),),
        ),
        RowLinkDef(
            "link_employees_timeoffrequests",
            "time_off_requests",
            "link_timeoffrequests_hashkey",
            ("requestid",),
            (("employeeid", "employee", "hub_employees"),),
        ),
        RowLinkDef(
            "link_employees_reviewers",
            "performance_reviews",
            "link_performancereviews_hashkey",
            ("reviewid",),
            (
                ("employeeid", "employee", "hub_employees"),
                ("reviewerid", "reviewer", "hub_employees"),
            ),
        ),
        RowLinkDef(
            "link_products_stocklocations",
            "inventory",
            "link_inventory_hashkey",
            ("inventoryid",),
            (
                ("productid", "product", "hub_products"),
                ("locationid", "location", "hub_stocklocations"),
            ),
        ),
    ]
}

# Links whose batch needs another link's batch of the same run.
LINK_DEPENDENCIES = {
    ORDER_LINE_PAIR_LINK: "link_customer_user",
    ORDER_LINE_ROW_LINK: "link_customers_users",
}

LINK_SOURCES = {
    **{n: d.source for n, d in PAIR_LINKS.items()},
    **{n: d.source for n, d in ROW_LINKS.items()},
    ORDER_LINE_PAIR_LINK: "sales_order_lines",
    ORDER_LINE_ROW_LINK: "sales_order_lines",
}

LINK_HUBS = {
    **{n: tuple(dict.fromkeys(h for _, _, h in d.roles)) for n, d in PAIR_LINKS.items()},
    **{n: tuple(dict.fromkeys(h for _, _, h in d.roles)) for n, d in ROW_LINKS.items()},
    ORDER_LINE_PAIR_LINK: ("hub_customers", "hub_users", "hub_products"),
    ORDER_LINE_ROW_LINK: ("hub_products",),
}

LINK_KEYS = {
    **{n: "link_hashkey" for n in PAIR_LINKS},
    **{n: d.key for n, d in ROW_LINKS.items()},
    ORDER_LINE_PAIR_LINK: "link_hashkey",
    ORDER_LINE_ROW_LINK: "link_salesorderlines_hashkey",
}


def _roles(defn, hubs: dict[str, DataFrame]) -> list[Role]:
    return [Role(col, role, hubs[hub_name]) for col, role, hub_name in defn.roles]


# -- pair links -----------------------------------------------------------
def pair_link_batch(
    name: str,
    sources: dict[str, DataFrame],
    hubs: dict[str, DataFrame],
    load_ts: _dt.datetime | str,
    as_of: _dt.date | str,
) -> DataFrame:
    """One pair link's batch from raw rows, matched untrimmed to hub keys."""
    if name == ORDER_LINE_PAIR_LINK:
        return order_line_pair_link(sources, hubs, load_ts, as_of)
    d = PAIR_LINKS[name]
    rows = sources[d.source].where(d.rule(as_of))
    return pair_link(rows, _roles(d, hubs), d.record_source, load_ts)


def order_pair_keys(
    sources: dict[str, DataFrame], hubs: dict[str, DataFrame], as_of: _dt.date | str
) -> DataFrame:
    """Raw order id to the customer-salesperson link keys it qualifies for."""
    d = PAIR_LINKS["link_customer_user"]
    rows = sources[d.source].where(d.rule(as_of))
    keys = pair_link_keys(rows, _roles(d, hubs), key="salesorder_hashkey", keep=("salesorderid",))
    return keys.select("salesorderid", "salesorder_hashkey")


def order_line_pair_link(
    sources: dict[str, DataFrame],
    hubs: dict[str, DataFrame],
    load_ts: _dt.datetime | str,
    as_of: _dt.date | str,
) -> DataFrame:
    """Customer-salesperson order pairs linked to the products on their lines.

    An order id that stands on many orders and many lines, such as a blank one,
    links each of its pairs to each of its products.
    """
    lines = sources["sales_order_lines"].where(present("salesorderlineid") & positive("quantity")).select("salesorderid", "productid")
    products = resolve(lines, "productid", hubs["hub_products"], "product_hashkey").select("salesorderid", "product_hashkey")
    out = pairs_through(order_pair_keys(sources, hubs, as_of), products, "salesorderid").select(
        link_hash("salesorder_hashkey", "product_hashkey").alias("link_hashkey"), "salesorder_hashkey", "product_hashkey"
    )
    return stamp(out, source("sales_order_lines").record_source, load_ts)


# -- row links --------------------------------------------------------------
def _row_link_input(name: str, sources: dict[str, DataFrame]) -> DataFrame:
    d = ROW_LINKS[name]
    if name == "link_contacts_accounts":
        # Contacts that pass staging; the contact id is trimmed, the account
        # id is kept as staging stores it, untrimmed.
        rows = passing_contacts(sources["contacts"])
        return rows.select(
            trim_spaces("contactid").alias("contactid"), F.col("accountid")
        )
    return staged(sources[d.source], d.source)


def _row_link_roles(name: str, hubs: dict[str, DataFrame]) -> list[Role]:
    d = ROW_LINKS[name]
    roles = _roles(d, hubs)
    if name == "link_contacts_accounts":
        # The contacts hub is loaded from exactly these rows, so every
        # contact id is in it: hash it instead of joining the hub.
        roles[0] = Role(roles[0].column, roles[0].name, None)
    return roles


def row_link_batch(
    name: str,
    sources: dict[str, DataFrame],
    hubs: dict[str, DataFrame],
    load_ts: _dt.datetime | str,
    order_link: DataFrame | None = None,
) -> DataFrame:
    """One row link's batch: one row per source id (or id pair).

    The order-line link also needs the batch of ``link_customers_users`` from
    the same run, as ``order_link``.
    """
    if name == ORDER_LINE_ROW_LINK:
        return order_line_row_link(sources, hubs, load_ts, order_link)
    d = ROW_LINKS[name]
    rows = _row_link_input(name, sources)
    return row_link(
        rows, list(d.key_columns), d.key, _row_link_roles(name, hubs), d.record_source, load_ts
    )


def row_link_with_ids(
    name: str,
    sources: dict[str, DataFrame],
    hubs: dict[str, DataFrame],
    order_link: DataFrame | None = None,
) -> DataFrame:
    """Every qualifying row of a row link with its source ids, before one row
    per key is chosen."""
    if name == ORDER_LINE_ROW_LINK:
        return _order_line_rows(sources, hubs, order_link)
    d = ROW_LINKS[name]
    rows = _row_link_input(name, sources)
    return row_link_rows(rows, list(d.key_columns), d.key, _row_link_roles(name, hubs))


def _order_line_rows(
    sources: dict[str, DataFrame], hubs: dict[str, DataFrame], order_link: DataFrame
) -> DataFrame:
    if order_link is None:
        raise ValueError("the order-line row link needs the order link batch")
    lines = staged(sources["sales_order_lines"], "sales_order_lines").select(
        "salesorderlineid", "salesorderid", "productid"
    )
    lines = lines.withColumn("salesorder_hashkey", hash_key("salesorderid"))
    orders = order_link.select(F.col("link_salesorders_hashkey").alias("salesorder_hashkey"))
    lines = lines.join(orders, on="salesorder_hashkey", how="left_semi")
    lines = resolve(lines, "productid", hubs["hub_products"], "product_hashkey")
    return lines.select(
        hash_key("salesorderlineid").alias("link_salesorderlines_hashkey"),
        "salesorderlineid",
        "salesorderid",
        "productid",
        "salesorder_hashkey",
        "product_hashkey",
    )


def order_line_row_link(
    sources: dict[str, DataFrame],
    hubs: dict[str, DataFrame],
    load_ts: _dt.datetime | str,
    order_link: DataFrame | None,
) -> DataFrame:
    """Order lines linked to their order (by the order link's key) and product.

    The order link stores only the hash of each order id, so lines are
    matched on the hash of their trimmed order id, with a semi join.
    """
    rows = _order_line_rows(sources, hubs, order_link)
    chosen = one_per_key(
        rows.select("link_salesorderlines_hashkey", "salesorder_hashkey", "product_hashkey"),
        "link_salesorderlines_hashkey",
    )
    return stamp(chosen, source("sales_order_lines").record_source, load_ts)


def link_batch(
    name: str,
    sources: dict[str, DataFrame],
    hubs: dict[str, DataFrame],
    load_ts: _dt.datetime | str,
    as_of: _dt.date | str,
    order_link: DataFrame | None = None,
) -> DataFrame:
    """Any link's batch, by name."""
    if name in PAIR_LINKS or name == ORDER_LINE_PAIR_LINK:
        return pair_link_batch(name, sources, hubs, load_ts, as_of)
    return row_link_batch(name, sources, hubs, load_ts, order_link)


def is_pair_link(name: str) -> bool:
    return name in PAIR_LINKS or name == ORDER_LINE_PAIR_LINK
