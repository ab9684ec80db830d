"""The declared data checks of the vault, as four suites.

Link checks run on the row links *with their source ids*, before one row per
key is chosen, so their uniqueness checks see repeated source ids. A check
whose parent table is not loaded is left out of its suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultsmith.functions.rules import DECLARED_EMAIL_PATTERN, ISO_DATE_PATTERN
from vaultsmith.operators.checks import Check, run_suite
from vaultsmith.plans.staging import ACCOUNT_TYPES
from vaultsmith.sources.lookups import TASK_STATUSES

# Customer types the customer satellite check accepts.
CHECKED_CUSTOMER_TYPES = ("Individual", "Corporate")
# User roles the user satellite check accepts.
CHECKED_USER_ROLES = ("Admin", "Salesperson", "Manager", "User")
# Plan types the benefit plan satellite check accepts (wider than its load).
CHECKED_PLAN_TYPES = ("Health", "Retirement", "Dental", "Vision")
# Lead statuses the lead satellite check accepts.
CHECKED_LEAD_STATUSES = ("New", "Contacted", "Qualified", "Lost")
# Opportunity stages the opportunity satellite check accepts.
CHECKED_STAGES = (
    "Prospecting",
    "Qualification",
    "Proposal",
    "Negotiation",
    "Closed Won",
    "Closed Lost",
)

STAGING_CHECKS = [
    Check("stg_accounts", "accountid", "not_null"),
    Check("stg_accounts", "accountid", "unique"),
    Check("stg_accounts", "accounttype", "accepted_values", values=ACCOUNT_TYPES),
    Check(
        "stg_accounts", "annualrevenue", "relationships", parent="stg_accounts",
        parent_column="accountid",
    ),
    Check("stg_accounts", "annualrevenue", "greater_than", bound=0),
    Check("stg_contacts", "contactid", "not_null"),
    Check("stg_contacts", "email", "not_null"),
    Check("stg_contacts", "accountid", "not_null"),
    Check("stg_contacts", "contactid", "unique"),
    Check(
        "stg_contacts", "accountid", "relationships", parent="stg_accounts",
        parent_column="accountid",
    ),
]

CHECKED_HUBS = (
    "hub_accounts",
    "hub_contacts",
    "hub_customers",
    "hub_users",
    "hub_products",
    "hub_stocklocations",
    "hub_tasks",
    "hub_employees",
    "hub_benefitplans",
    "hub_departments",
    "hub_jobpositions",
    "hub_leads",
    "hub_opportunities",
    "hub_productcategories",
    "hub_purchaseorders",
    "hub_suppliers",
)


def hub_checks(hubs: list[str]) -> list[Check]:
    out = []
    for h in CHECKED_HUBS:
        if h in hubs:
            out += [Check(h, "business_key", "not_null"), Check(h, "business_key", "unique")]
    return out


def _rel(table, column, parent, parent_column="business_key"):
    return Check(table, column, "relationships", parent=parent, parent_column=parent_column)


# Row link -> (source id, [(id column, parent table, parent column)]).
LINK_CHECKS = {
    "link_employees_benefitplans": (
        "enrollmentid",
        [("employeeid", "hub_employees", "business_key"),
         ("benefitplanid", "hub_benefitplans", "business_key")],
    ),
    "link_products_stocklocations": (
        "inventoryid",
        [("productid", "hub_products", "business_key"),
         ("locationid", "hub_stocklocations", "business_key")],
    ),
    "link_employees_jobpositions_departments": (
        "jobhistoryid",
        [("employeeid", "hub_employees", "business_key"),
         ("jobid", "hub_jobpositions", "business_key"),
         ("departmentid", "hub_departments", "business_key")],
    ),
    "link_employees_payrolls": ("payrollid", [("employeeid", "hub_employees", "business_key")]),
    "link_employees_reviewers": (
        "reviewid",
        [("employeeid", "hub_employees", "business_key"),
         ("reviewerid", "hub_employees", "business_key")],
    ),
    "link_customers_users": (
        "salesorderid",
        [("customerid", "hub_customers", "business_key"),
         ("salespersonid", "hub_users", "business_key")],
    ),
    "link_salesorders_products": (
        "salesorderlineid",
        [("salesorderid", "link_customers_users", "salesorderid"),
         ("productid", "hub_products", "business_key")],
    ),
    "link_employees_timeoffrequests": (
        "requestid",
        [("employeeid", "hub_employees", "business_key")],
    ),
}


def link_checks(available: set[str]) -> list[Check]:
    """Unique and not-null source ids, and relationships of each row link."""
    out = []
    for link, (id_col, rels) in LINK_CHECKS.items():
        if link not in available or any(p not in available for _, p, _ in rels):
            continue
        out.append(Check(link, id_col, "unique"))
        out.append(Check(link, id_col, "not_null"))
        out += [Check(link, c, "not_null") for c, _, _ in rels]
        out += [_rel(link, c, p, pc) for c, p, pc in rels]
    return out


# Satellite -> its declared checks, with the parents each needs.
def _sat_checks() -> dict[str, list[Check]]:
    e = DECLARED_EMAIL_PATTERN
    return {
        "sat_accounts_details": [
            Check("sat_accounts_details", "accountid", "not_null"),
            # The satellite has no account name: the check reads the staged
            # accounts whose id the satellite holds.
            Check("sat_accounts_details", "accountname", "not_null",
                  frame="sat_accounts_details_staged"),
            Check("sat_accounts_details", "phonenumber", "not_null"),
            _rel("sat_accounts_details", "accountid", "hub_accounts"),
            Check("sat_accounts_details", "accounttype", "accepted_values", values=ACCOUNT_TYPES),
            Check("sat_accounts_details", "annualrevenue", "expression",
                  expr="annualrevenue > 0"),
        ],
        "sat_benefitplans_details": [
            Check("sat_benefitplans_details", "benefitplanid", "not_null"),
            Check("sat_benefitplans_details", "planname", "not_null"),
            Check("sat_benefitplans_details", "providername", "not_null"),
            _rel("sat_benefitplans_details", "benefitplanid", "hub_benefitplans"),
            Check("sat_benefitplans_details", "plantype", "accepted_values",
                  values=CHECKED_PLAN_TYPES),
        ],
        "sat_contacts_details": [
            Check("sat_contacts_details", "contactid", "not_null"),
            Check("sat_contacts_details", "contactname", "not_null"),
            Check("sat_contacts_details", "email", "not_null"),
            _rel("sat_contacts_details", "contactid", "hub_contacts"),
            Check("sat_contacts_details", "email", "unique"),
            Check("sat_contacts_details", "email", "pattern", pattern=e),
        ],
        "sat_customers_details": [
            Check("sat_customers_details", "customerid", "not_null"),
            Check("sat_customers_details", "customername", "not_null"),
            Check("sat_customers_details", "contactinformation", "not_null"),
            _rel("sat_customers_details", "customerid", "hub_customers"),
            Check("sat_customers_details", "customertype", "accepted_values",
                  values=CHECKED_CUSTOMER_TYPES),
        ],
        "sat_departments_details": [
            Check("sat_departments_details", "departmentid", "not_null"),
            Check("sat_departments_details", "departmentname", "not_null"),
            _rel("sat_departments_details", "departmentid", "hub_departments"),
            _rel("sat_departments_details", "manageremployeeid", "hub_employees"),
        ],
        "sat_employees_details": [
            *[Check("sat_employees_details", c, "not_null")
              for c in ("employeeid", "firstname", "lastname", "email", "jobid", "departmentid")],
            _rel("sat_employees_details", "employeeid", "hub_employees"),
            _rel("sat_employees_details", "jobid", "hub_jobpositions"),
            _rel("sat_employees_details", "departmentid", "hub_departments"),
            Check("sat_employees_details", "email", "unique"),
            Check("sat_employees_details", "email", "pattern", pattern=e),
        ],
        "sat_jobpositions_details": [
            Check("sat_jobpositions_details", "jobid", "not_null"),
            Check("sat_jobpositions_details", "jobtitle", "not_null"),
            _rel("sat_jobpositions_details", "jobid", "hub_jobpositions"),
        ],
        "sat_leads_details": [
            Check("sat_leads_details", "leadid", "not_null"),
            Check("sat_leads_details", "contactname", "not_null"),
            Check("sat_leads_details", "email", "not_null"),
            _rel("sat_leads_details", "leadid", "hub_leads"),
            Check("sat_leads_details", "email", "pattern", pattern=e),
            Check("sat_leads_details", "leadstatus", "accepted_values",
                  values=CHECKED_LEAD_STATUSES),
        ],
        "sat_opportunities_details": [
            Check("sat_opportunities_details", "opportunityid", "not_null"),
            _rel("sat_opportunities_details", "opportunityid", "hub_opportunities"),
            Check("sat_opportunities_details", "opportunitystage", "accepted_values",
                  values=CHECKED_STAGES),
            Check("sat_opportunities_details", "estimatedamount", "expression",
                  expr="estimatedamount > 0"),
        ],
        "sat_products_details": [
            Check("sat_products_details", "productid", "not_null"),
            Check("sat_products_details", "productname", "not_null"),
            _rel("sat_products_details", "productid", "hub_products"),
            _rel("sat_products_details", "categoryid", "hub_productcategories"),
            Check("sat_products_details", "saleprice", "expression", expr="saleprice >= 0"),
            Check("sat_products_details", "costprice", "expression", expr="costprice >= 0"),
        ],
        "sat_productcategories_details": [
            Check("sat_productcategories_details", "categoryid", "not_null"),
            Check("sat_productcategories_details", "categoryname", "not_null"),
            _rel("sat_productcategories_details", "categoryid", "hub_productcategories"),
        ],
        "sat_purchaseorders_details": [
            Check("sat_purchaseorders_details", "purchaseorderid", "not_null"),
            _rel("sat_purchaseorders_details", "purchaseorderid", "hub_purchaseorders"),
            Check("sat_purchaseorders_details", "orderdate", "pattern", pattern=ISO_DATE_PATTERN),
            Check("sat_purchaseorders_details", "totalamount", "expression",
                  expr="totalamount > 0"),
        ],
        "sat_stocklocations_details": [
            Check("sat_stocklocations_details", "locationid", "not_null"),
            Check("sat_stocklocations_details", "locationname", "not_null"),
            _rel("sat_stocklocations_details", "locationid", "hub_stocklocations"),
        ],
        "sat_suppliers_details": [
            Check("sat_suppliers_details", "supplierid", "not_null"),
            Check("sat_suppliers_details", "suppliername", "not_null"),
            Check("sat_suppliers_details", "contactinformation", "not_null"),
            _rel("sat_suppliers_details", "supplierid", "hub_suppliers"),
        ],
        "sat_tasks_details": [
            Check("sat_tasks_details", "taskid", "not_null"),
            _rel("sat_tasks_details", "taskid", "hub_tasks"),
            Check("sat_tasks_details", "status", "accepted_values", values=TASK_STATUSES),
            Check("sat_tasks_details", "duedate", "pattern", pattern=ISO_DATE_PATTERN),
        ],
        "sat_users_details": [
            Check("sat_users_details", "userid", "not_null"),
            Check("sat_users_details", "username", "not_null"),
            Check("sat_users_details", "email", "not_null"),
            _rel("sat_users_details", "userid", "hub_users"),
            Check("sat_users_details", "email", "unique"),
            Check("sat_users_details", "email", "pattern", pattern=e),
            Check("sat_users_details", "userrole", "accepted_values",
                  values=CHECKED_USER_ROLES),
        ],
        "sat_compensations": [
            Check("sat_compensations", "employeeid", "not_null"),
            _rel("sat_compensations", "employeeid", "hub_employees"),
            Check("sat_compensations", "basesalary", "expression", expr="basesalary > 0"),
            Check("sat_compensations", "effectivedate", "pattern", pattern=ISO_DATE_PATTERN),
        ],
    }


def satellite_checks(available: set[str]) -> list[Check]:
    out = []
    for sat, checks in _sat_checks().items():
        if sat not in available:
            continue
        for c in checks:
            if c.kind == "relationships" and c.parent not in available:
                continue
            if c.frame == "sat_accounts_details_staged" and "stg_accounts" not in available:
                continue
            out.append(c)
    return out


def _with_frames(checks: list[Check], tables: dict[str, DataFrame]) -> tuple[list, dict]:
    """Resolves checks that read another frame than their table's."""
    frames = dict(tables)
    if any(c.frame == "sat_accounts_details_staged" for c in checks):
        frames["sat_accounts_details_staged"] = tables["stg_accounts"].join(
            tables["sat_accounts_details"].select("accountid"), "accountid", "left_semi"
        )
    return checks, frames


def checks_staging(tables: dict[str, DataFrame]) -> DataFrame:
    return run_suite(STAGING_CHECKS, tables)


def checks_hubs(tables: dict[str, DataFrame]) -> DataFrame:
    return run_suite(hub_checks(list(tables)), tables)


def checks_links(tables: dict[str, DataFrame]) -> DataFrame:
    return run_suite(link_checks(set(tables)), tables)


def checks_satellites(tables: dict[str, DataFrame]) -> DataFrame:
    checks, frames = _with_frames(satellite_checks(set(tables)), tables)
    return run_suite(checks, frames)

