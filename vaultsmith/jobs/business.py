"""Business report jobs, and the job that links records of the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultsmith.jobs.common import DEFAULT_AS_OF, DEFAULT_LOAD_TS, read, read_many
from vaultsmith.operators.audit import run_id
from vaultsmith.plans import business as plan
from vaultsmith.plans.vault import HISTORY, UPSERT, merge_into
from vaultsmith.session import fresh_folder
from vaultsmith.sources.store import TableStore


def account_overview(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each valid account with its contacts, open tasks and next due date."""
    return plan.account_overview(*(read(spark, base_dir, n) for n in ("accounts", "contacts", "tasks")), as_of)


def product_stock_shortage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products to reorder: open orders ask for more than is available."""
    return plan.product_stock_shortage(*(read(spark, base_dir, n) for n in ("sales_order_lines", "sales_orders", "inventory")))


def payroll_cost_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly pay of each department."""
    return plan.payroll_cost_by_department(*(read(spark, base_dir, n) for n in ("payrolls", "job_histories")))


def category_sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales of each product category and the categories below it."""
    return plan.category_sales_rollup(*(read(spark, base_dir, n) for n in ("sales_order_lines", "sales_orders", "products", "product_categories")))


def same_as_people(spark: SparkSession, base_dir: str, load_ts=DEFAULT_LOAD_TS, root: str | None = None) -> DataFrame:
    """Writes the table that links each record of a person to the first one.

    It lies below ``root``, or in a fresh folder of the checkpoint root.
    """
    links = plan.same_as_people(read_many(spark, base_dir, ("leads", "contacts", "customers")), load_ts)
    store = TableStore(spark, root or fresh_folder(spark, "same-as"))
    merge_into(store, "link_same_as_people", links, run_id(load_ts), UPSERT, ["record_source", "business_key"])
    return store.read("link_same_as_people")


def employee_month_snapshot(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each employee's job, department, pay and rating at the last twelve month ends."""
    return plan.employee_month_snapshot(*(read(spark, base_dir, n) for n in ("employees", "job_histories", "payrolls", "performance_reviews")), as_of)


def absence_days_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly days of approved leave of each department."""
    return plan.absence_days_by_department(*(read(spark, base_dir, n) for n in ("time_off_requests", "job_histories")))


def purchase_orders_entered_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase orders that repeat another of the same supplier and amount within a week."""
    return plan.purchase_orders_entered_twice(*(read(spark, base_dir, n) for n in ("purchase_orders", "suppliers")))


def record_contact_accounts(store: TableStore, contacts: DataFrame, accounts: DataFrame, load_ts) -> DataFrame:
    """Adds one load to the history of the contacts' accounts, and returns it.

    There is one row for each time that a contact belonged to an account. The
    stored table ``contact_accounts`` also holds the times without one. Contacts
    that the load lacks stay as they were, and repeating a load changes nothing.
    """
    merge_into(store, "contact_accounts", plan.contact_accounts(contacts, accounts, load_ts), run_id(load_ts), HISTORY, "contactid")
    return store.read("contact_accounts").where("accountid is not null")


ACCOUNT_OVERVIEW_SQL = """
WITH a AS (
  SELECT trim(accountid, ' ') AS accountid, trim(accountname, ' ') AS accountname,
         row_number() OVER (PARTITION BY trim(accountid, ' ') ORDER BY trim(accountname, ' ') NULLS FIRST) AS rn
  FROM accounts
  WHERE trim(accountid, ' ') <> '' AND trim(phone, ' ') <> ''
    AND trim(accounttype, ' ') IN ('Corporate Customer', 'Individual Customer')
    AND (annualrevenue IS NULL OR annualrevenue > 0)
), c AS (
  SELECT DISTINCT trim(accountid, ' ') AS accountid, trim(contactid, ' ') AS contactid FROM contacts
  WHERE trim(contactid, ' ') <> '' AND trim(accountid, ' ') <> '' AND trim(email, ' ') <> '' AND email LIKE '%@%.%'
), t AS (
  SELECT trim(taskid, ' ') AS taskid, trim(relatedtoid, ' ') AS related, duedate FROM tasks
  WHERE trim(taskid, ' ') <> '' AND trim(status, ' ') IN ('Not Started', 'In Progress', 'Deferred')
), todo AS (
  SELECT a.accountid, t.taskid, t.duedate FROM a JOIN t ON t.related = a.accountid WHERE a.rn = 1
  UNION ALL SELECT c.accountid, t.taskid, t.duedate FROM c JOIN t ON t.related = c.contactid
)
SELECT accountid, accountname,
       (SELECT count(*) FROM c WHERE c.accountid = a.accountid) AS contacts,
       (SELECT count(DISTINCT taskid) FROM todo WHERE todo.accountid = a.accountid) AS open_tasks,
       (SELECT min(duedate) FROM todo WHERE todo.accountid = a.accountid AND duedate >= DATE '2026-07-01') AS next_duedate
FROM a WHERE rn = 1
"""

PRODUCT_STOCK_SHORTAGE_SQL = """
WITH l AS (
  SELECT trim(salesorderid, ' ') AS o, trim(productid, ' ') AS p, quantity, row_number() OVER (
    PARTITION BY trim(salesorderlineid, ' ')
    ORDER BY trim(salesorderid, ' ') NULLS FIRST, trim(productid, ' ') NULLS FIRST, quantity NULLS FIRST) AS rn
  FROM sales_order_lines WHERE trim(salesorderlineid, ' ') <> ''
), o AS (
  SELECT trim(salesorderid, ' ') AS o, trim(status, ' ') AS status, row_number() OVER (
    PARTITION BY trim(salesorderid, ' ')
    ORDER BY orderdate NULLS FIRST, trim(customerid, ' ') NULLS FIRST, trim(salespersonid, ' ') NULLS FIRST,
             totalamount NULLS FIRST, trim(status, ' ') NULLS FIRST) AS rn
  FROM sales_orders WHERE trim(salesorderid, ' ') <> ''
), i AS (
  SELECT trim(productid, ' ') AS p, quantityonhand AS h, quantityreserved AS r, row_number() OVER (
    PARTITION BY trim(inventoryid, ' ')
    ORDER BY trim(productid, ' ') NULLS FIRST, trim(productname, ' ') NULLS FIRST, trim(locationid, ' ') NULLS FIRST,
             quantityonhand NULLS FIRST, quantityreserved NULLS FIRST) AS rn
  FROM inventory WHERE trim(inventoryid, ' ') <> ''
), d AS (
  SELECT p, sum(quantity) AS demand FROM l
  WHERE rn = 1 AND quantity > 0 AND p <> '' AND o IN (SELECT o FROM o WHERE rn = 1 AND status = 'Open') GROUP BY p
), s AS (
  SELECT p, sum(h - r) AS available FROM i WHERE rn = 1 AND r >= 0 AND r <= h GROUP BY p
)
SELECT d.p AS productid, CAST(demand AS BIGINT) AS demand, CAST(coalesce(available, 0) AS BIGINT) AS available,
       CAST(demand - coalesce(available, 0) AS BIGINT) AS shortage
FROM d LEFT JOIN s ON s.p = d.p WHERE demand > coalesce(available, 0)
"""

PAYROLL_COST_BY_DEPARTMENT_SQL = """
WITH p AS (
  SELECT trim(payrollid, ' ') AS id, trim(employeeid, ' ') AS e, payperiodend AS day, grosspay, netpay, row_number() OVER (
    PARTITION BY trim(payrollid, ' ')
    ORDER BY trim(employeeid, ' ') NULLS FIRST, payperiodstart NULLS FIRST, payperiodend NULLS FIRST,
             grosspay NULLS FIRST, netpay NULLS FIRST) AS rn
  FROM payrolls WHERE trim(payrollid, ' ') <> ''
), s AS (
  SELECT * FROM p WHERE rn = 1 AND e <> '' AND day IS NOT NULL AND grosspay > 0 AND netpay > 0 AND netpay <= grosspay
), j AS (
  SELECT trim(jobhistoryid, ' ') AS id, trim(employeeid, ' ') AS e, trim(departmentid, ' ') AS d, startdate, enddate
  FROM job_histories WHERE trim(jobhistoryid, ' ') <> '' AND trim(departmentid, ' ') <> ''
), m AS (
  SELECT s.*, j.d, row_number() OVER (
    PARTITION BY s.id ORDER BY j.startdate DESC NULLS LAST, j.id DESC NULLS LAST, j.d DESC NULLS LAST) AS choice
  FROM s LEFT JOIN j ON j.e = s.e AND j.startdate <= s.day AND (j.enddate IS NULL OR s.day <= j.enddate)
)
SELECT d AS departmentid, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS payslips,
       count(DISTINCT e) AS employees, sum(grosspay) AS grosspay, sum(netpay) AS netpay
FROM m WHERE choice = 1 GROUP BY ALL
"""

CATEGORY_SALES_ROLLUP_SQL = """
WITH RECURSIVE l AS (
  SELECT trim(salesorderid, ' ') AS o, trim(productid, ' ') AS p, quantity, subtotal, row_number() OVER (
    PARTITION BY trim(salesorderlineid, ' ')
    ORDER BY trim(salesorderid, ' ') NULLS FIRST, trim(productid, ' ') NULLS FIRST, quantity NULLS FIRST,
             unitprice NULLS FIRST, subtotal NULLS FIRST) AS rn
  FROM sales_order_lines WHERE trim(salesorderlineid, ' ') <> ''
), o AS (
  SELECT trim(salesorderid, ' ') AS o, orderdate,
         row_number() OVER (PARTITION BY trim(salesorderid, ' ') ORDER BY orderdate NULLS FIRST) AS rn
  FROM sales_orders WHERE trim(salesorderid, ' ') <> ''
), p AS (
  SELECT trim(productid, ' ') AS p, nullif(trim(categoryid, ' '), '') AS c, row_number() OVER (
    PARTITION BY trim(productid, ' ')
    ORDER BY trim(productname, ' ') NULLS FIRST, trim(productcode, ' ') NULLS FIRST, trim(categoryid, ' ') NULLS FIRST) AS rn
  FROM products WHERE trim(productid, ' ') <> ''
), k AS (
  SELECT trim(categoryid, ' ') AS c, trim(parentcategoryid, ' ') AS above, row_number() OVER (
    PARTITION BY trim(categoryid, ' ')
    ORDER BY trim(categoryname, ' ') NULLS FIRST, trim(parentcategoryid, ' ') NULLS FIRST) AS rn
  FROM product_categories WHERE trim(categoryid, ' ') <> ''
), sold AS (
  SELECT p.c, CAST(date_trunc('month', o.orderdate) AS DATE) AS month, l.subtotal
  FROM l JOIN o ON o.o = l.o AND o.rn = 1 AND o.orderdate IS NOT NULL LEFT JOIN p ON p.p = l.p AND p.rn = 1
  WHERE l.rn = 1 AND l.quantity > 0 AND l.subtotal IS NOT NULL
), up AS (
  SELECT DISTINCT c, c AS above FROM sold
  UNION
  SELECT up.c, k.above FROM up JOIN k ON k.c = up.above AND k.rn = 1 AND k.above <> ''
)
SELECT up.above AS categoryid, month, coalesce(sum(subtotal) FILTER (WHERE up.above IS NOT DISTINCT FROM up.c), 0) AS own_amount,
       sum(subtotal) AS total_amount, count(*) AS lines
FROM sold JOIN up ON up.c IS NOT DISTINCT FROM sold.c GROUP BY ALL
"""

SAME_AS_PEOPLE_SQL = """
WITH RECURSIVE e AS (
  SELECT 'LEADS' AS s, trim(leadid, ' ') AS k, lower(trim(email, ' ')) AS email FROM leads WHERE trim(leadid, ' ') <> ''
  UNION SELECT 'CUSTOMERS', trim(customerid, ' '), lower(trim(email, ' ')) FROM customers WHERE trim(customerid, ' ') <> ''
  UNION SELECT 'CONTACTS', trim(contactid, ' '), lower(trim(email, ' ')) FROM contacts
  WHERE trim(contactid, ' ') IN (
    SELECT trim(contactid, ' ') FROM contacts WHERE trim(contactid, ' ') <> '' AND trim(accountid, ' ') <> '' AND email LIKE '%@%.%')
), n AS (
  SELECT s || chr(1) || k AS n, email FROM e WHERE email LIKE '%@%'
), pairs AS (
  SELECT DISTINCT a.n AS a, b.n AS b FROM n a JOIN n b ON a.email = b.email
), reach AS (
  SELECT a, b FROM pairs
  UNION
  SELECT reach.a, pairs.b FROM reach JOIN pairs ON pairs.a = reach.b
), m AS (
  SELECT a, min(b) AS b FROM reach GROUP BY a
)
SELECT split_part(a, chr(1), 1) AS record_source, split_part(a, chr(1), 2) AS business_key, md5(split_part(a, chr(1), 2)) AS hash_key,
       split_part(b, chr(1), 1) AS master_source, split_part(b, chr(1), 2) AS master_business_key,
       md5(split_part(b, chr(1), 2)) AS master_hash_key, TIMESTAMP '2026-07-01 00:00:00' AS load_date
FROM m WHERE a <> b
"""

EMPLOYEE_MONTH_SNAPSHOT_SQL = """
WITH m AS (
  SELECT CAST(DATE '2026-07-01' - to_months(CAST(i AS INTEGER)) AS DATE) - 1 AS month_end FROM range(12) r(i)
), e AS (
  SELECT trim(employeeid, ' ') AS e, hiredate, row_number() OVER (
    PARTITION BY trim(employeeid, ' ')
    ORDER BY nullif(trim(firstname, ' '), '') NULLS FIRST, nullif(trim(lastname, ' '), '') NULLS FIRST, dateofbirth NULLS FIRST,
             nullif(trim(gender, ' '), '') NULLS FIRST, hiredate NULLS FIRST) AS rn
  FROM employees WHERE trim(employeeid, ' ') <> ''
), j AS (
  SELECT trim(jobhistoryid, ' ') AS id, trim(employeeid, ' ') AS e, nullif(trim(jobid, ' '), '') AS job, startdate, enddate,
         nullif(trim(departmentid, ' '), '') AS d, row_number() OVER (
    PARTITION BY trim(jobhistoryid, ' ')
    ORDER BY nullif(trim(employeeid, ' '), '') NULLS FIRST, nullif(trim(jobid, ' '), '') NULLS FIRST, startdate NULLS FIRST,
             enddate NULLS FIRST, nullif(trim(departmentid, ' '), '') NULLS FIRST) AS rn
  FROM job_histories WHERE trim(jobhistoryid, ' ') <> ''
), p AS (
  SELECT trim(payrollid, ' ') AS id, trim(employeeid, ' ') AS e, payperiodend AS day, grosspay, row_number() OVER (
    PARTITION BY trim(payrollid, ' ')
    ORDER BY nullif(trim(employeeid, ' '), '') NULLS FIRST, payperiodstart NULLS FIRST, payperiodend NULLS FIRST, grosspay NULLS FIRST) AS rn
  FROM payrolls WHERE trim(payrollid, ' ') <> ''
), r AS (
  SELECT trim(reviewid, ' ') AS id, trim(employeeid, ' ') AS e, reviewperiodend AS day, overallrating, row_number() OVER (
    PARTITION BY trim(reviewid, ' ')
    ORDER BY nullif(trim(employeeid, ' '), '') NULLS FIRST, reviewperiodstart NULLS FIRST, reviewperiodend NULLS FIRST,
             nullif(trim(reviewerid, ' '), '') NULLS FIRST, overallrating NULLS FIRST) AS rn
  FROM performance_reviews WHERE trim(reviewid, ' ') <> ''
), em AS (
  SELECT e, month_end FROM e, m WHERE rn = 1 AND hiredate <= month_end
), jm AS (
  SELECT em.e, month_end, job, d, row_number() OVER (PARTITION BY em.e, month_end ORDER BY startdate DESC, id DESC) AS choice
  FROM em JOIN j ON j.e = em.e AND j.rn = 1 AND startdate <= month_end AND (enddate IS NULL OR month_end <= enddate)
), pm AS (
  SELECT em.e, month_end, grosspay, row_number() OVER (PARTITION BY em.e, month_end ORDER BY day DESC, id DESC) AS choice
  FROM em JOIN p ON p.e = em.e AND p.rn = 1 AND grosspay > 0 AND day <= month_end
), rm AS (
  SELECT em.e, month_end, overallrating, row_number() OVER (PARTITION BY em.e, month_end ORDER BY day DESC, id DESC) AS choice
  FROM em JOIN r ON r.e = em.e AND r.rn = 1 AND overallrating IS NOT NULL AND day <= month_end
)
SELECT em.e AS employeeid, em.month_end, job AS jobid, d AS departmentid, grosspay, CAST(overallrating AS BIGINT) AS rating
FROM em
LEFT JOIN jm ON jm.e = em.e AND jm.month_end = em.month_end AND jm.choice = 1
LEFT JOIN pm ON pm.e = em.e AND pm.month_end = em.month_end AND pm.choice = 1
LEFT JOIN rm ON rm.e = em.e AND rm.month_end = em.month_end AND rm.choice = 1
"""
