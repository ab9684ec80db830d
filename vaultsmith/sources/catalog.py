"""Declared raw sources and how to read them.

Each raw table is read with a fixed, declared column list. Declaring the
list keeps the Parquet scan pruned to those columns, fixes the types the loads
expect, and makes a missing optional column read as null instead of failing.
Column names follow the source system; types are the vault's.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

@dataclass(frozen=True)
class Source:
    """One raw table: its declared columns and the optional ones."""

    name: str
    columns: tuple[tuple[str, str], ...]
    optional: tuple[tuple[str, str], ...] = ()

    @property
    def id_column(self) -> str:
        """The table's own id: always its first declared column."""
        return self.columns[0][0]

    @property
    def record_source(self) -> str:
        """The audit name of the table: its name in upper case."""
        return self.name.upper()

    @property
    def all_columns(self) -> tuple[tuple[str, str], ...]:
        return self.columns + self.optional


def _src(name: str, columns: str, optional: str = "") -> Source:
    def parse(spec: str) -> tuple[tuple[str, str], ...]:
        out = []
        for item in re.split(r",(?![^()]*\))", spec):
            item = item.strip()
            if not item:
                continue
            col, _, typ = item.partition(" ")
            out.append((col, typ.strip() or "string"))
        return tuple(out)

    return Source(name, parse(columns), parse(optional))


# The 25 raw tables of the CRM, HR and ERP systems, with their declared
# columns in source order. A bare name is a string column.
SOURCES: dict[str, Source] = {
    s.name: s
    for s in [
        _src(
            "accounts",
            "accountid, accountname, accounttype, industry, annualrevenue decimal(18,2), "
            "phone, website, billingaddress, shippingaddress, ownerid",
        ),
        _src(
            "benefit_enrollments",
            "enrollmentid, employeeid, benefitplanid, enrollmentdate date, coveragelevel",
        ),
        _src("benefit_plans", "benefitplanid, planname, plantype, provider"),
        _src(
            "compensations",
            "compensationid, employeeid, basesalary decimal(18,2), currency, "
            "effectivedate date, bonuseligible boolean",
        ),
        _src(
            "contacts",
            "contactid, accountid, firstname, lastname, title, email, phone, "
            "mailingaddress, ownerid",
        ),
        _src("customers", "customerid, customername, email, phone, address, customertype"),
        _src("departments", "departmentid, departmentname, location, managerid"),
        _src(
            "employees",
            "employeeid, firstname, lastname, dateofbirth date, gender, hiredate date, "
            "jobid, departmentid, managerid, email, phone, address, employmentstatus",
        ),
        _src(
            "inventory",
            "inventoryid, productid, productname, locationid, quantityonhand bigint, "
            "quantityreserved bigint",
        ),
        _src(
            "job_histories",
            "jobhistoryid, employeeid, jobid, startdate date, enddate date, departmentid",
        ),
        _src("job_positions", "jobid, jobtitle, joblevel, jobfamily, description"),
        _src(
            "leads",
            "leadid, firstname, lastname, company, email, phone, status, source, ownerid",
        ),
        _src(
            "opportunities",
            "opportunityid, accountid, opportunityname, stage, amount decimal(18,2), "
            "closedate date, probability decimal(18,2), ownerid",
            optional="description",
        ),
        _src(
            "payrolls",
            "payrollid, employeeid, payperiodstart date, payperiodend date, "
            "grosspay decimal(18,2), netpay decimal(18,2), taxeswithheld decimal(18,2), "
            "deductions decimal(18,2)",
        ),
        _src(
            "performance_reviews",
            "reviewid, employeeid, reviewperiodstart date, reviewperiodend date, "
            "reviewerid, overallrating bigint, comments",
        ),
        _src(
            "products",
            "productid, productname, productcode, categoryid, saleprice decimal(18,2), "
            "costprice decimal(18,2), description, uom",
        ),
        _src(
            "product_categories",
            "categoryid, categoryname, parentcategoryid",
            optional="description",
        ),
        _src(
            "purchase_orders",
            "purchaseorderid, orderdate date, supplierid, totalamount decimal(18,2), status",
        ),
        _src(
            "sales_orders",
            "salesorderid, orderdate date, customerid, salespersonid, "
            "totalamount decimal(18,2), status",
        ),
        _src(
            "sales_order_lines",
            "salesorderlineid, salesorderid, productid, quantity bigint, "
            "unitprice decimal(18,2), subtotal decimal(18,2)",
        ),
        _src(
            "stock_locations",
            "locationid, locationname, locationtype",
            optional="address",
        ),
        _src("suppliers", "supplierid, suppliername, email, phone, address"),
        _src(
            "tasks",
            "taskid, subject, status, priority, duedate date, ownerid, relatedtoid",
            optional="description",
        ),
        _src(
            "time_off_requests",
            "requestid, employeeid, requestdate date, startdate date, enddate date, "
            "timeofftype, status",
        ),
        _src("users", "userid, firstname, lastname, email, role, profile"),
    ]
}


def source(name: str) -> Source:
    """The declaration of one raw table, by its lower-case name."""
    try:
        return SOURCES[name.lower()]
    except KeyError:
        raise KeyError(f"unknown source table {name!r}") from None


def conform(df: DataFrame, name: str) -> DataFrame:
    """Projects a raw DataFrame onto its declared columns and types.

    Declared columns must be present; an absent optional column becomes a
    null of its type. Casts to the type a column already has are removed by
    the optimizer, so this costs nothing on conforming input.
    """
    decl = source(name)
    present = {c.lower(): c for c in df.columns}
    cols = []
    for col, typ in decl.columns:
        if col not in present:
            raise ValueError(f"source {name!r} lacks declared column {col!r}")
        cols.append(F.col(present[col]).cast(typ).alias(col))
    for col, typ in decl.optional:
        if col in present:
            cols.append(F.col(present[col]).cast(typ).alias(col))
        else:
            cols.append(F.lit(None).cast(typ).alias(col))
    return df.select(*cols)


def read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scans one raw table stored as Parquet at ``path``.

    Only the declared columns are read; filters applied later reach the scan.
    """
    return conform(spark.read.parquet(path), name)


def source_path(base_dir: str, name: str) -> str:
    """Location of a raw table inside a folder of ``<name>.parquet`` files."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_sources(
    spark: SparkSession, base_dir: str, names: list[str] | tuple[str, ...]
) -> dict[str, DataFrame]:
    """Reads several raw tables from one folder, keyed by name."""
    return {n: read_source(spark, source_path(base_dir, n), n) for n in names}
