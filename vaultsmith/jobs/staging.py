"""Staging jobs: cleaned copies of the raw tables.

Each job has a reference statement in DuckDB SQL over the raw tables (as
views under their own names) stating the same result independently; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultsmith.jobs.common import DEFAULT_LOAD_TS, read, write_target
from vaultsmith.plans import staging as plan
from vaultsmith.sources.catalog import source, source_path


def stg_accounts_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed accounts with a nonblank id, published as a temporary view."""
    plan.stg_accounts_view(read(spark, base_dir, "accounts")).createOrReplaceTempView(
        "stg_accounts_view"
    )
    return spark.table("stg_accounts_view")


def stg_contacts_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed contacts with a plausible email and a full name, as a view."""
    plan.stg_contacts_view(read(spark, base_dir, "contacts")).createOrReplaceTempView(
        "stg_contacts_view"
    )
    return spark.table("stg_contacts_view")


def stg_accounts(spark: SparkSession, base_dir: str, load_ts=DEFAULT_LOAD_TS, root=None) -> DataFrame:
    """Valid accounts, one row per trimmed id, with audit columns."""
    batch = plan.stg_accounts(read(spark, base_dir, "accounts"), load_ts)
    return write_target(spark, "stg_accounts", batch, load_ts, root)


def stg_contacts(spark: SparkSession, base_dir: str, load_ts=DEFAULT_LOAD_TS, root=None) -> DataFrame:
    """Valid contacts, one row per trimmed id, with audit columns."""
    batch = plan.stg_contacts(read(spark, base_dir, "contacts"), load_ts)
    return write_target(spark, "stg_contacts", batch, load_ts, root)


def _generic(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        delivered = {c.lower() for c in spark.read.parquet(source_path(base_dir, name)).columns}
        return plan.staged(read(spark, base_dir, name), name).select(*(c for c, _ in source(name).all_columns if c in delivered))

    job.__name__ = f"stg_{name}"
    job.__doc__ = f"Raw {name} rows with a nonblank id, every text column trimmed."
    return job


stg_users = _generic("users")
stg_customers = _generic("customers")
stg_products = _generic("products")
stg_stock_locations = _generic("stock_locations")
stg_inventory = _generic("inventory")
stg_sales_orders = _generic("sales_orders")
stg_sales_order_lines = _generic("sales_order_lines")
stg_tasks = _generic("tasks")
stg_employees = _generic("employees")
stg_performance_reviews = _generic("performance_reviews")
stg_leads = _generic("leads")
stg_payrolls = _generic("payrolls")
stg_job_histories = _generic("job_histories")
stg_product_categories = _generic("product_categories")


STG_ACCOUNTS_VIEW_SQL = """
SELECT trim(accountid, ' ') AS accountid, trim(accountname, ' ') AS accountname,
       trim(accounttype, ' ') AS accounttype, trim(industry, ' ') AS industry, annualrevenue,
       trim(phone, ' ') AS phone, trim(website, ' ') AS website,
       trim(billingaddress, ' ') AS billingaddress, trim(shippingaddress, ' ') AS shippingaddress,
       trim(ownerid, ' ') AS ownerid
FROM accounts
WHERE accountid IS NOT NULL AND trim(accountid, ' ') <> ''
"""

STG_CONTACTS_VIEW_SQL = """
SELECT trim(contactid, ' ') AS contactid, trim(accountid, ' ') AS accountid,
       trim(firstname, ' ') AS firstname, trim(lastname, ' ') AS lastname,
       trim(title, ' ') AS title, trim(email, ' ') AS email, trim(phone, ' ') AS phone,
       trim(mailingaddress, ' ') AS mailingaddress, trim(ownerid, ' ') AS ownerid,
       trim(firstname, ' ') || ' ' || trim(lastname, ' ') AS contact_name
FROM contacts
WHERE contactid IS NOT NULL AND trim(contactid, ' ') <> ''
  AND email IS NOT NULL AND trim(email, ' ') <> '' AND trim(email, ' ') LIKE '%@%.%'
"""

STG_ACCOUNTS_SQL = """
WITH passing AS (
  SELECT trim(accountid, ' ') AS accountid, trim(accountname, ' ') AS accountname,
         trim(accounttype, ' ') AS accounttype, trim(industry, ' ') AS industry, annualrevenue,
         trim(phone, ' ') AS phonenumber, trim(website, ' ') AS website,
         trim(billingaddress, ' ') AS address
  FROM accounts
  WHERE accountid IS NOT NULL AND trim(accountid, ' ') <> ''
    AND phone IS NOT NULL AND trim(phone, ' ') <> ''
    AND trim(accounttype, ' ') IN ('Corporate Customer', 'Individual Customer')
    AND (annualrevenue IS NULL OR annualrevenue > 0)
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY accountid
    ORDER BY accountname NULLS FIRST, accounttype NULLS FIRST, industry NULLS FIRST,
             annualrevenue NULLS FIRST, phonenumber NULLS FIRST, website NULLS FIRST,
             address NULLS FIRST) AS rn
  FROM passing
)
SELECT accountid, accountname, accounttype, industry, annualrevenue, phonenumber, website,
       address, TIMESTAMP '2026-07-01 00:00:00' AS load_date, 'ACCOUNTS' AS record_source
FROM ranked WHERE rn = 1
"""

STG_CONTACTS_SQL = """
WITH passing AS (
  SELECT trim(contactid, ' ') AS contactid, trim(firstname, ' ') AS firstname,
         trim(lastname, ' ') AS lastname,
         trim(firstname, ' ') || ' ' || trim(lastname, ' ') AS contactname,
         trim(email, ' ') AS email, trim(phone, ' ') AS phonenumber,
         trim(mailingaddress, ' ') AS address, trim(title, ' ') AS position, accountid
  FROM contacts
  WHERE contactid IS NOT NULL AND trim(contactid, ' ') <> ''
    AND accountid IS NOT NULL AND trim(accountid, ' ') <> ''
    AND email IS NOT NULL AND trim(email, ' ') <> '' AND email LIKE '%@%.%'
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY contactid
    ORDER BY firstname NULLS FIRST, lastname NULLS FIRST, contactname NULLS FIRST,
             email NULLS FIRST, phonenumber NULLS FIRST, address NULLS FIRST,
             position NULLS FIRST, accountid NULLS FIRST) AS rn
  FROM passing
)
SELECT contactid, firstname, lastname, contactname, email, phonenumber, address, position,
       accountid, TIMESTAMP '2026-07-01 00:00:00' AS load_date, 'CONTACTS' AS record_source
FROM ranked WHERE rn = 1
"""

STG_USERS_SQL = """
SELECT trim(userid, ' ') AS userid, trim(firstname, ' ') AS firstname,
       trim(lastname, ' ') AS lastname, trim(email, ' ') AS email, trim(role, ' ') AS role,
       trim(profile, ' ') AS profile
FROM users WHERE userid IS NOT NULL AND trim(userid, ' ') <> ''
"""

STG_CUSTOMERS_SQL = """
SELECT trim(customerid, ' ') AS customerid, trim(customername, ' ') AS customername,
       trim(email, ' ') AS email, trim(phone, ' ') AS phone, trim(address, ' ') AS address,
       trim(customertype, ' ') AS customertype
FROM customers WHERE customerid IS NOT NULL AND trim(customerid, ' ') <> ''
"""

STG_PRODUCTS_SQL = """
SELECT trim(productid, ' ') AS productid, trim(productname, ' ') AS productname,
       trim(productcode, ' ') AS productcode, trim(categoryid, ' ') AS categoryid,
       saleprice, costprice, trim(description, ' ') AS description, trim(uom, ' ') AS uom
FROM products WHERE productid IS NOT NULL AND trim(productid, ' ') <> ''
"""

STG_STOCK_LOCATIONS_SQL = """
SELECT trim(locationid, ' ') AS locationid, trim(locationname, ' ') AS locationname,
       trim(locationtype, ' ') AS locationtype, trim(address, ' ') AS address
FROM stock_locations WHERE locationid IS NOT NULL AND trim(locationid, ' ') <> ''
"""

STG_INVENTORY_SQL = """
SELECT trim(inventoryid, ' ') AS inventoryid, trim(productid, ' ') AS productid,
       trim(productname, ' ') AS productname, trim(locationid, ' ') AS locationid,
       quantityonhand, quantityreserved
FROM inventory WHERE inventoryid IS NOT NULL AND trim(inventoryid, ' ') <> ''
"""

STG_SALES_ORDERS_SQL = """
SELECT trim(salesorderid, ' ') AS salesorderid, orderdate, trim(customerid, ' ') AS customerid,
       trim(salespersonid, ' ') AS salespersonid, totalamount, trim(status, ' ') AS status
FROM sales_orders WHERE salesorderid IS NOT NULL AND trim(salesorderid, ' ') <> ''
"""

STG_SALES_ORDER_LINES_SQL = """
SELECT trim(salesorderlineid, ' ') AS salesorderlineid, trim(salesorderid, ' ') AS salesorderid,
       trim(productid, ' ') AS productid, quantity, unitprice, subtotal
FROM sales_order_lines
WHERE salesorderlineid IS NOT NULL AND trim(salesorderlineid, ' ') <> ''
"""

STG_TASKS_SQL = """
SELECT trim(taskid, ' ') AS taskid, trim(subject, ' ') AS subject, trim(status, ' ') AS status,
       trim(priority, ' ') AS priority, duedate, trim(ownerid, ' ') AS ownerid,
       trim(relatedtoid, ' ') AS relatedtoid, trim(description, ' ') AS description
FROM tasks WHERE taskid IS NOT NULL AND trim(taskid, ' ') <> ''
"""

STG_EMPLOYEES_SQL = """
SELECT trim(employeeid, ' ') AS employeeid, trim(firstname, ' ') AS firstname,
       trim(lastname, ' ') AS lastname, dateofbirth, trim(gender, ' ') AS gender, hiredate,
       trim(jobid, ' ') AS jobid, trim(departmentid, ' ') AS departmentid,
       trim(managerid, ' ') AS managerid, trim(email, ' ') AS email, trim(phone, ' ') AS phone,
       trim(address, ' ') AS address, trim(employmentstatus, ' ') AS employmentstatus
FROM employees WHERE employeeid IS NOT NULL AND trim(employeeid, ' ') <> ''
"""

STG_PERFORMANCE_REVIEWS_SQL = """
SELECT trim(reviewid, ' ') AS reviewid, trim(employeeid, ' ') AS employeeid,
       reviewperiodstart, reviewperiodend, trim(reviewerid, ' ') AS reviewerid, overallrating,
       trim(comments, ' ') AS comments
FROM performance_reviews WHERE reviewid IS NOT NULL AND trim(reviewid, ' ') <> ''
"""

STG_LEADS_SQL = """
SELECT trim(leadid, ' ') AS leadid, trim(firstname, ' ') AS firstname,
       trim(lastname, ' ') AS lastname, trim(company, ' ') AS company, trim(email, ' ') AS email,
       trim(phone, ' ') AS phone, trim(status, ' ') AS status, trim(source, ' ') AS source,
       trim(ownerid, ' ') AS ownerid
FROM leads WHERE leadid IS NOT NULL AND trim(leadid, ' ') <> ''
"""

STG_PAYROLLS_SQL = """
SELECT trim(payrollid, ' ') AS payrollid, trim(employeeid, ' ') AS employeeid, payperiodstart,
       payperiodend, grosspay, netpay, taxeswithheld, deductions
FROM payrolls WHERE payrollid IS NOT NULL AND trim(payrollid, ' ') <> ''
"""

STG_JOB_HISTORIES_SQL = """
SELECT trim(jobhistoryid, ' ') AS jobhistoryid, trim(employeeid, ' ') AS employeeid,
       trim(jobid, ' ') AS jobid, startdate, enddate, trim(departmentid, ' ') AS departmentid
FROM job_histories WHERE jobhistoryid IS NOT NULL AND trim(jobhistoryid, ' ') <> ''
"""

STG_PRODUCT_CATEGORIES_SQL = """
SELECT trim(categoryid, ' ') AS categoryid, trim(categoryname, ' ') AS categoryname,
       trim(parentcategoryid, ' ') AS parentcategoryid
FROM product_categories WHERE categoryid IS NOT NULL AND trim(categoryid, ' ') <> ''
"""
