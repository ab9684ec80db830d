"""The seventeen satellites: current attributes of each entity.

A satellite keeps one row per natural key, replaced by each later valid
version (an upsert), and may gain columns over time. Rules test raw input
columns; output columns are trimmed unless stated. Every satellite's own
key is nonblank and, by its rules, eligible for the entity's hub, so the
own-hub test needs no join; tests against *other* hubs are semi joins.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.rules import (
    at_most,
    nonblank,
    not_future,
    not_past,
    null_or,
    one_of,
    positive,
    present,
    valid_email,
)
from vaultsmith.functions.text import full_name, trim_spaces
from vaultsmith.operators.satellites import optional_parent, satellite
from vaultsmith.plans.staging import ACCOUNT_TYPES
from vaultsmith.sources.catalog import source

# Customer types the customer satellite accepts, trimmed, case-sensitive.
CUSTOMER_TYPES = ("Individual", "Corporate")
# Benefit plan types the benefit plan satellite accepts.
PLAN_TYPES = ("Health", "Retirement")


def t(c: str) -> Column:
    """A trimmed column."""
    return trim_spaces(c)


def _all_nonblank(*cols: str) -> Column:
    cond = nonblank(cols[0])
    for c in cols[1:]:
        cond = cond & nonblank(c)
    return cond


@dataclass(frozen=True)
class SatelliteDef:
    name: str
    source: str
    key: str
    # (output name, expression, input columns it reads)
    columns: Callable[[], list[tuple[str, Column, tuple[str, ...]]]]
    rule: Callable[[_dt.date | str], Column]
    # (expression on the raw row, hub name): the value must be a hub key
    parents: Callable[[], list[tuple[Column, str]]] = lambda: []
    # (expression on the raw row, lookup name): the value must be listed
    lookups: Callable[[], list[tuple[Column, str]]] = lambda: []
    # (expression, hub name): null or a hub key
    optional_parents: Callable[[], list[tuple[Column, str]]] = lambda: []

    @property
    def record_source(self) -> str:
        return source(self.source).record_source


SATELLITES: dict[str, SatelliteDef] = {
    d.name: d
    for d in [
        SatelliteDef(
            "sat_accounts_details",
            "accounts",
            "accountid",
            lambda: [
                ("accountid", t("accountid"), ("accountid",)),
                ("accounttype", t("accounttype"), ("accounttype",)),
                ("industry", t("industry"), ("industry",)),
                ("annualrevenue", F.col("annualrevenue"), ("annualrevenue",)),
                ("phonenumber", t("phone"), ("phone",)),
                ("address", t("billingaddress"), ("billingaddress",)),
            ],
            lambda as_of: _all_nonblank("accountid", "phone")
            & one_of(t("accounttype"), ACCOUNT_TYPES)
            & positive("annualrevenue"),
        ),
        SatelliteDef(
            "sat_benefitplans_details",
            "benefit_plans",
            "benefitplanid",
            lambda: [
                ("benefitplanid", t("benefitplanid"), ("benefitplanid",)),
                ("planname", t("planname"), ("planname",)),
                ("plantype", t("plantype"), ("plantype",)),
                ("providername", t("provider"), ("provider",)),
            ],
            lambda as_of: _all_nonblank("benefitplanid", "planname")
            & one_of(t("plantype"), PLAN_TYPES)
            & present("provider"),
            lookups=lambda: [(t("provider"), "authorized_providers")],
        ),
        SatelliteDef(
            "sat_contacts_details",
            "contacts",
            "contactid",
            lambda: [
                ("contactid", t("contactid"), ("contactid",)),
                ("firstname", t("firstname"), ("firstname",)),
                ("lastname", t("lastname"), ("lastname",)),
                ("contactname", full_name("firstname", "lastname"), ("firstname", "lastname")),
                ("email", t("email"), ("email",)),
                ("phonenumber", t("phone"), ("phone",)),
                ("address", t("mailingaddress"), ("mailingaddress",)),
                ("position", t("title"), ("title",)),
            ],
            lambda as_of: _all_nonblank("contactid", "accountid", "email")
            & valid_email(t("email")),
            parents=lambda: [(F.col("accountid"), "hub_accounts")],
        ),
        SatelliteDef(
            "sat_customers_details",
            "customers",
            "customerid",
            lambda: [
                ("customerid", t("customerid"), ("customerid",)),
                ("customername", t("customername"), ("customername",)),
                ("customertype", t("customertype"), ("customertype",)),
                ("contactinformation", t("email"), ("email",)),
                ("address", t("address"), ("address",)),
            ],
            lambda as_of: _all_nonblank("customerid", "customername")
            & one_of(t("customertype"), CUSTOMER_TYPES),
        ),
        SatelliteDef(
            "sat_departments_details",
            "departments",
            "departmentid",
            lambda: [
                ("departmentid", t("departmentid"), ("departmentid",)),
                ("departmentname", t("departmentname"), ("departmentname",)),
                ("location", t("location"), ("location",)),
                ("manageremployeeid", t("managerid"), ("managerid",)),
            ],
            lambda as_of: _all_nonblank("departmentid", "departmentname"),
            optional_parents=lambda: [(t("managerid"), "hub_employees")],
        ),
        SatelliteDef(
            "sat_employees_details",
            "employees",
            "employeeid",
            lambda: [
                ("employeeid", t("employeeid"), ("employeeid",)),
                ("firstname", t("firstname"), ("firstname",)),
                ("lastname", t("lastname"), ("lastname",)),
                ("email", t("email"), ("email",)),
                ("phonenumber", t("phone"), ("phone",)),
                ("address", t("address"), ("address",)),
                ("hiredate", F.col("hiredate"), ("hiredate",)),
                ("jobid", t("jobid"), ("jobid",)),
                ("departmentid", t("departmentid"), ("departmentid",)),
            ],
            lambda as_of: _all_nonblank("employeeid", "firstname", "lastname"),
            parents=lambda: [
                (t("departmentid"), "hub_departments"),
                (t("jobid"), "hub_jobpositions"),
            ],
        ),
        SatelliteDef(
            "sat_jobpositions_details",
            "job_positions",
            "jobid",
            lambda: [
                ("jobid", t("jobid"), ("jobid",)),
                ("jobtitle", t("jobtitle"), ("jobtitle",)),
                ("joblevel", t("joblevel"), ("joblevel",)),
                ("jobfamily", t("jobfamily"), ("jobfamily",)),
                ("description", t("description"), ("description",)),
            ],
            lambda as_of: _all_nonblank("jobid", "jobtitle"),
        ),
        SatelliteDef(
            "sat_leads_details",
            "leads",
            "leadid",
            lambda: [
                ("leadid", t("leadid"), ("leadid",)),
                ("firstname", t("firstname"), ("firstname",)),
                ("lastname", t("lastname"), ("lastname",)),
                ("contactname", full_name("firstname", "lastname"), ("firstname", "lastname")),
                ("company", t("company"), ("company",)),
                ("email", t("email"), ("email",)),
                ("phonenumber", t("phone"), ("phone",)),
                ("leadstatus", t("status"), ("status",)),
                ("source", t("source"), ("source",)),
            ],
            lambda as_of: nonblank("leadid")
            & nonblank(full_name("firstname", "lastname"))
            & nonblank("email"),
            parents=lambda: [(t("ownerid"), "hub_users")],
            lookups=lambda: [(t("status"), "lead_statuses")],
        ),
        SatelliteDef(
            "sat_opportunities_details",
            "opportunities",
            "opportunityid",
            lambda: [
                ("opportunityid", t("opportunityid"), ("opportunityid",)),
                ("opportunityname", t("opportunityname"), ("opportunityname",)),
                ("opportunitystage", t("stage"), ("stage",)),
                ("estimatedamount", F.col("amount"), ("amount",)),
                ("closedate", F.col("closedate"), ("closedate",)),
                ("description", t("description"), ("description",)),
            ],
            lambda as_of: nonblank("opportunityid") & positive("amount"),
            lookups=lambda: [(t("stage"), "opportunity_stages")],
        ),
        SatelliteDef(
            "sat_productcategories_details",
            "product_categories",
            "categoryid",
            lambda: [
                ("categoryid", t("categoryid"), ("categoryid",)),
                ("categoryname", t("categoryname"), ("categoryname",)),
                ("categorydescription", t("description"), ("description",)),
                ("parentcategoryid", t("parentcategoryid"), ("parentcategoryid",)),
            ],
            lambda as_of: _all_nonblank("categoryid", "categoryname"),
        ),
        SatelliteDef(
            "sat_products_details",
            "products",
            "productid",
            lambda: [
                ("productid", t("productid"), ("productid",)),
                ("productname", t("productname"), ("productname",)),
                ("productcode", t("productcode"), ("productcode",)),
                ("categoryid", t("categoryid"), ("categoryid",)),
                ("saleprice", F.col("saleprice"), ("saleprice",)),
                ("costprice", F.col("costprice"), ("costprice",)),
                ("description", t("description"), ("description",)),
                ("unitofmeasure", t("uom"), ("uom",)),
            ],
            lambda as_of: _all_nonblank("productid", "productname")
            & positive("saleprice")
            & positive("costprice")
            & at_most("costprice", "saleprice"),
        ),
        SatelliteDef(
            "sat_purchaseorders_details",
            "purchase_orders",
            "purchaseorderid",
            lambda: [
                ("purchaseorderid", t("purchaseorderid"), ("purchaseorderid",)),
                ("orderdate", F.col("orderdate"), ("orderdate",)),
                ("totalamount", F.col("totalamount"), ("totalamount",)),
                ("status", t("status"), ("status",)),
            ],
            lambda as_of: nonblank("purchaseorderid")
            & not_future("orderdate", as_of)
            & positive("totalamount"),
        ),
        SatelliteDef(
            "sat_stocklocations_details",
            "stock_locations",
            "locationid",
            lambda: [
                ("locationid", t("locationid"), ("locationid",)),
                ("locationname", t("locationname"), ("locationname",)),
                ("locationtype", t("locationtype"), ("locationtype",)),
                ("address", t("address"), ("address",)),
            ],
            lambda as_of: _all_nonblank("locationid", "locationname"),
        ),
        SatelliteDef(
            "sat_suppliers_details",
            "suppliers",
            "supplierid",
            lambda: [
                ("supplierid", t("supplierid"), ("supplierid",)),
                ("suppliername", t("suppliername"), ("suppliername",)),
                ("contactinformation", t("email"), ("email",)),
                ("address", t("address"), ("address",)),
            ],
            lambda as_of: _all_nonblank("supplierid", "suppliername", "email"),
        ),
        SatelliteDef(
            "sat_tasks_details",
            "tasks",
            "taskid",
            lambda: [
                ("taskid", t("taskid"), ("taskid",)),
                ("subject", t("subject"), ("subject",)),
                ("status", t("status"), ("status",)),
                ("priority", t("priority"), ("priority",)),
                ("duedate", F.col("duedate"), ("duedate",)),
                ("relatedentityid", t("relatedtoid"), ("relatedtoid",)),
                ("description", t("description"), ("description",)),
            ],
            lambda as_of: nonblank("taskid") & null_or("duedate", not_past("duedate", as_of)),
            parents=lambda: [(t("ownerid"), "hub_users")],
            lookups=lambda: [(t("status"), "task_statuses")],
        ),
        SatelliteDef(
            "sat_users_details",
            "users",
            "userid",
            lambda: [
                ("userid", t("userid"), ("userid",)),
                ("username", full_name("firstname", "lastname"), ("firstname", "lastname")),
                ("email", t("email"), ("email",)),
                ("userrole", t("role"), ("role",)),
                ("profile", t("profile"), ("profile",)),
            ],
            lambda as_of: _all_nonblank("userid", "firstname", "lastname", "email"),
        ),
        SatelliteDef(
            "sat_compensations",
            "compensations",
            "compensationid",
            lambda: [
                ("compensationid", t("compensationid"), ("compensationid",)),
                ("employeeid", t("employeeid"), ("employeeid",)),
                ("basesalary", F.col("basesalary"), ("basesalary",)),
                ("currency", t("currency"), ("currency",)),
                ("effectivedate", F.col("effectivedate"), ("effectivedate",)),
                ("bonuseligibility", F.col("bonuseligible"), ("bonuseligible",)),
            ],
            lambda as_of: nonblank("compensationid")
            & positive("basesalary")
            & not_future("effectivedate", as_of),
            parents=lambda: [(t("employeeid"), "hub_employees")],
        ),
    ]
}


def satellite_hubs(name: str) -> tuple[str, ...]:
    """Hubs a satellite tests its rows against."""
    d = SATELLITES[name]
    return tuple(
        dict.fromkeys([h for _, h in d.parents()] + [h for _, h in d.optional_parents()])
    )


def satellite_lookups(name: str) -> tuple[str, ...]:
    return tuple(n for _, n in SATELLITES[name].lookups())


def available_columns(
    raw: DataFrame, columns: list[tuple[str, Column, tuple[str, ...]]]
) -> list[tuple[str, Column]]:
    """The satellite columns a batch can fill, from the inputs each one reads.

    A batch that lacks a source column loads the others; merging it with
    column adding keeps the stored values of the missing one.
    """
    have = set(raw.columns)
    return [(n, e) for n, e, inputs in columns if set(inputs) <= have]


def satellite_batch(
    name: str,
    raw: DataFrame,
    hubs: dict[str, DataFrame],
    lookups: dict[str, DataFrame],
    load_ts: _dt.datetime | str,
    as_of: _dt.date | str,
) -> DataFrame:
    """One satellite's batch from its raw source rows."""
    d = SATELLITES[name]
    rows = raw
    for expr, hub_name in d.optional_parents():
        rows = optional_parent(rows, expr, hubs[hub_name])
    return satellite(
        rows,
        d.key,
        available_columns(raw, d.columns()),
        d.rule(as_of),
        d.record_source,
        load_ts,
        parents=[(expr, hubs[h]) for expr, h in d.parents()],
        lookups=[(expr, lookups[n]) for expr, n in d.lookups()],
    )
