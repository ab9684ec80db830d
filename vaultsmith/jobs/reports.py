"""Report jobs over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultsmith.jobs import staging
from vaultsmith.jobs.common import CORE_SOURCES, DEFAULT_LOAD_TS, read, read_many
from vaultsmith.jobs.links import link_rows_with_ids
from vaultsmith.operators.audit import run_id
from vaultsmith.plans import reports as plan
from vaultsmith.plans.vault import APPEND, merge_into
from vaultsmith.session import fresh_folder
from vaultsmith.sources.store import TableStore


def account_contact_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which valid contacts belong to which valid accounts, with both keys."""
    rows = link_rows_with_ids(spark, base_dir, "link_contacts_accounts")
    return plan.account_contact_roster(rows)


def rejected_source_rows(
    spark: SparkSession, base_dir: str, store_root: str | None = None
) -> DataFrame:
    """Raw account and contact rows that staging drops, with their reasons.

    They are written beside the two staging tables of the same run (below
    ``store_root``, or a fresh folder under the checkpoint root) and read back.
    """
    rejected = plan.rejected_rows(read(spark, base_dir, "accounts"), read(spark, base_dir, "contacts"))
    store = TableStore(spark, store_root or fresh_folder(spark, "quarantine"))
    staging.stg_accounts(spark, base_dir, root=store.root)
    staging.stg_contacts(spark, base_dir, root=store.root)
    merge_into(store, "rejected_source_rows", rejected, run_id(DEFAULT_LOAD_TS), APPEND)
    return store.read("rejected_source_rows")


def source_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source ids found on two or more raw rows after trimming."""
    sources = read_many(spark, base_dir, CORE_SOURCES)
    return plan.union_all([plan.duplicate_keys(n, df) for n, df in sources.items()])


def source_orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per foreign-key column, rows and values that match no parent id."""
    return plan.source_orphan_references(read_many(spark, base_dir, CORE_SOURCES))


def email_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source with emails, rows passing the loose, strict and declared rules."""
    return plan.email_rule_report(read_many(spark, base_dir, plan.EMAIL_SOURCES))


ACCOUNT_CONTACT_ROSTER_SQL = """
WITH ha AS (
  SELECT DISTINCT trim(accountid, ' ') AS k FROM accounts
  WHERE accountid IS NOT NULL AND trim(accountid, ' ') <> ''
    AND phone IS NOT NULL AND trim(phone, ' ') <> ''
    AND trim(accounttype, ' ') IN ('Corporate Customer', 'Individual Customer')
    AND (annualrevenue IS NULL OR annualrevenue > 0)
), pairs AS (
  SELECT DISTINCT trim(contactid, ' ') AS contactid, accountid FROM contacts
  WHERE contactid IS NOT NULL AND trim(contactid, ' ') <> ''
    AND accountid IS NOT NULL AND trim(accountid, ' ') <> ''
    AND email IS NOT NULL AND trim(email, ' ') <> '' AND email LIKE '%@%.%'
    AND accountid IN (SELECT k FROM ha)
)
SELECT accountid, contactid, md5(accountid) AS account_hashkey, md5(contactid) AS contact_hashkey
FROM pairs
"""

REJECTED_SOURCE_ROWS_SQL = """
WITH a AS (
  SELECT 'accounts' AS table_name, accountid AS source_id, list_filter([
    CASE WHEN NOT coalesce(accountid IS NOT NULL AND trim(accountid, ' ') <> '', false)
         THEN 'id_blank' END,
    CASE WHEN NOT coalesce(phone IS NOT NULL AND trim(phone, ' ') <> '', false)
         THEN 'phone_blank' END,
    CASE WHEN NOT coalesce(trim(accounttype, ' ') IN ('Corporate Customer', 'Individual Customer'), false)
         THEN 'type_not_allowed' END,
    CASE WHEN annualrevenue IS NOT NULL AND annualrevenue <= 0 THEN 'revenue_not_positive' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM accounts
), c AS (
  SELECT 'contacts' AS table_name, contactid AS source_id, list_filter([
    CASE WHEN NOT coalesce(contactid IS NOT NULL AND trim(contactid, ' ') <> '', false)
         THEN 'id_blank' END,
    CASE WHEN NOT coalesce(accountid IS NOT NULL AND trim(accountid, ' ') <> '', false)
         THEN 'account_blank' END,
    CASE WHEN NOT coalesce(email IS NOT NULL AND trim(email, ' ') <> '', false)
         THEN 'email_blank' END,
    CASE WHEN coalesce(email IS NOT NULL AND trim(email, ' ') <> '', false)
          AND NOT email LIKE '%@%.%' THEN 'email_malformed' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM contacts
)
SELECT * FROM a WHERE len(reasons) > 0
UNION ALL
SELECT * FROM c WHERE len(reasons) > 0
"""

EMAIL_RULE_REPORT_SQL = r"""
WITH e AS (
  SELECT 'contacts' AS table_name, email FROM contacts
  UNION ALL SELECT 'customers', email FROM customers
  UNION ALL SELECT 'users', email FROM users
  UNION ALL SELECT 'employees', email FROM employees
), t AS (
  SELECT table_name, email IS NOT NULL AND trim(email, ' ') <> '' AS ok, trim(email, ' ') AS v
  FROM e
)
SELECT table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS nonblank,
       CAST(count(*) FILTER (WHERE ok AND v LIKE '%@%.%') AS BIGINT) AS loose_pass,
       CAST(count(*) FILTER (WHERE ok AND regexp_full_match(v, '[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\.[A-Za-z]{2,}')) AS BIGINT) AS strict_pass,
       CAST(count(*) FILTER (WHERE ok AND regexp_full_match(v, '(?s)[A-Za-z0-9+_.-]+@.+')) AS BIGINT) AS declared_pass
FROM t GROUP BY table_name
"""

SOURCE_ORPHAN_REFERENCES_SQL = """
WITH rel(child_table, child_column, parent_table, ref) AS (
  SELECT 'contacts', 'accountid', 'accounts', accountid FROM contacts
  UNION ALL SELECT 'accounts', 'ownerid', 'users', ownerid FROM accounts
  UNION ALL SELECT 'contacts', 'ownerid', 'users', ownerid FROM contacts
  UNION ALL SELECT 'tasks', 'ownerid', 'users', ownerid FROM tasks
  UNION ALL SELECT 'sales_orders', 'salespersonid', 'users', salespersonid FROM sales_orders
  UNION ALL SELECT 'sales_orders', 'customerid', 'customers', customerid FROM sales_orders
  UNION ALL SELECT 'sales_order_lines', 'salesorderid', 'sales_orders', salesorderid FROM sales_order_lines
  UNION ALL SELECT 'sales_order_lines', 'productid', 'products', productid FROM sales_order_lines
  UNION ALL SELECT 'inventory', 'productid', 'products', productid FROM inventory
  UNION ALL SELECT 'inventory', 'locationid', 'stock_locations', locationid FROM inventory
  UNION ALL SELECT 'employees', 'managerid', 'employees', managerid FROM employees
  UNION ALL SELECT 'performance_reviews', 'employeeid', 'employees', employeeid FROM performance_reviews
  UNION ALL SELECT 'performance_reviews', 'reviewerid', 'employees', reviewerid FROM performance_reviews
), ids(parent_table, id) AS (
  SELECT 'accounts', trim(accountid, ' ') FROM accounts
  UNION ALL SELECT 'users', trim(userid, ' ') FROM users
  UNION ALL SELECT 'customers', trim(customerid, ' ') FROM customers
  UNION ALL SELECT 'sales_orders', trim(salesorderid, ' ') FROM sales_orders
  UNION ALL SELECT 'products', trim(productid, ' ') FROM products
  UNION ALL SELECT 'stock_locations', trim(locationid, ' ') FROM stock_locations
  UNION ALL SELECT 'employees', trim(employeeid, ' ') FROM employees
), pid AS (
  SELECT DISTINCT parent_table, id FROM ids WHERE id IS NOT NULL AND id <> ''
), refs AS (
  SELECT child_table, child_column, parent_table, trim(ref, ' ') AS v FROM rel
  WHERE ref IS NOT NULL AND trim(ref, ' ') <> ''
), orphans AS (
  SELECT r.* FROM refs r
  WHERE NOT EXISTS (SELECT 1 FROM pid p WHERE p.parent_table = r.parent_table AND p.id = r.v)
), names AS (
  SELECT DISTINCT child_table, child_column, parent_table FROM rel
)
SELECT n.child_table, n.child_column, n.parent_table,
       CAST(count(o.v) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT o.v) AS BIGINT) AS orphan_values
FROM names n LEFT JOIN orphans o
  ON n.child_table = o.child_table AND n.child_column = o.child_column
GROUP BY n.child_table, n.child_column, n.parent_table
"""

SOURCE_DUPLICATE_KEYS_SQL = """
WITH per_row AS (
  SELECT 'accounts' AS table_name, trim(accountid, ' ') AS id, count(*) AS n
  FROM accounts WHERE accountid IS NOT NULL AND trim(accountid, ' ') <> ''
  GROUP BY accountid, accountname, accounttype, industry, annualrevenue, phone, website,
           billingaddress, shippingaddress, ownerid
  UNION ALL
  SELECT 'contacts', trim(contactid, ' '), count(*)
  FROM contacts WHERE contactid IS NOT NULL AND trim(contactid, ' ') <> ''
  GROUP BY contactid, accountid, firstname, lastname, title, email, phone, mailingaddress, ownerid
  UNION ALL
  SELECT 'customers', trim(customerid, ' '), count(*)
  FROM customers WHERE customerid IS NOT NULL AND trim(customerid, ' ') <> ''
  GROUP BY customerid, customername, email, phone, address, customertype
  UNION ALL
  SELECT 'users', trim(userid, ' '), count(*)
  FROM users WHERE userid IS NOT NULL AND trim(userid, ' ') <> ''
  GROUP BY userid, firstname, lastname, email, role, profile
  UNION ALL
  SELECT 'products', trim(productid, ' '), count(*)
  FROM products WHERE productid IS NOT NULL AND trim(productid, ' ') <> ''
  GROUP BY productid, productname, productcode, categoryid, saleprice, costprice, description, uom
  UNION ALL
  SELECT 'stock_locations', trim(locationid, ' '), count(*)
  FROM stock_locations WHERE locationid IS NOT NULL AND trim(locationid, ' ') <> ''
  GROUP BY locationid, locationname, locationtype, address
  UNION ALL
  SELECT 'inventory', trim(inventoryid, ' '), count(*)
  FROM inventory WHERE inventoryid IS NOT NULL AND trim(inventoryid, ' ') <> ''
  GROUP BY inventoryid, productid, productname, locationid, quantityonhand, quantityreserved
  UNION ALL
  SELECT 'sales_orders', trim(salesorderid, ' '), count(*)
  FROM sales_orders WHERE salesorderid IS NOT NULL AND trim(salesorderid, ' ') <> ''
  GROUP BY salesorderid, orderdate, customerid, salespersonid, totalamount, status
  UNION ALL
  SELECT 'sales_order_lines', trim(salesorderlineid, ' '), count(*)
  FROM sales_order_lines WHERE salesorderlineid IS NOT NULL AND trim(salesorderlineid, ' ') <> ''
  GROUP BY salesorderlineid, salesorderid, productid, quantity, unitprice, subtotal
  UNION ALL
  SELECT 'tasks', trim(taskid, ' '), count(*)
  FROM tasks WHERE taskid IS NOT NULL AND trim(taskid, ' ') <> ''
  GROUP BY taskid, subject, status, priority, duedate, ownerid, relatedtoid, description
  UNION ALL
  SELECT 'employees', trim(employeeid, ' '), count(*)
  FROM employees WHERE employeeid IS NOT NULL AND trim(employeeid, ' ') <> ''
  GROUP BY employeeid, firstname, lastname, dateofbirth, gender, hiredate, jobid, departmentid,
           managerid, email, phone, address, employmentstatus
  UNION ALL
  SELECT 'performance_reviews', trim(reviewid, ' '), count(*)
  FROM performance_reviews WHERE reviewid IS NOT NULL AND trim(reviewid, ' ') <> ''
  GROUP BY reviewid, employeeid, reviewperiodstart, reviewperiodend, reviewerid, overallrating,
           comments
)
SELECT table_name, id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM per_row GROUP BY table_name, id HAVING sum(n) >= 2
"""
