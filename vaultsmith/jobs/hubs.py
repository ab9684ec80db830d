"""Hub jobs: every valid business key of an entity, once, with its hash key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultsmith.jobs.common import DEFAULT_LOAD_TS, read, write_target
from vaultsmith.plans.hubs import HUBS, hub_batch


def _hub_job(name: str):
    def job(spark: SparkSession, base_dir: str, load_ts=DEFAULT_LOAD_TS, root=None) -> DataFrame:
        batch = hub_batch(name, read(spark, base_dir, HUBS[name].source), load_ts)
        return write_target(spark, name, batch, load_ts, root)

    job.__name__ = name
    job.__doc__ = (
        f"The {HUBS[name].source} hub: one row per distinct trimmed nonblank "
        f"{HUBS[name].key} among eligible rows, with its MD5 hash key. "
        "Only unseen keys are added to the stored hub."
    )
    return job


hub_accounts = _hub_job("hub_accounts")
hub_contacts = _hub_job("hub_contacts")
hub_customers = _hub_job("hub_customers")
hub_users = _hub_job("hub_users")
hub_products = _hub_job("hub_products")
hub_stocklocations = _hub_job("hub_stocklocations")
hub_tasks = _hub_job("hub_tasks")
hub_employees = _hub_job("hub_employees")


HUB_ACCOUNTS_SQL = """
SELECT md5(k) AS hash_key, k AS business_key, TIMESTAMP '2026-07-01 00:00:00' AS load_date,
       'ACCOUNTS' AS record_source
FROM (SELECT DISTINCT trim(accountid, ' ') AS k FROM accounts
      WHERE accountid IS NOT NULL AND trim(accountid, ' ') <> ''
        AND phone IS NOT NULL AND trim(phone, ' ') <> ''
        AND trim(accounttype, ' ') IN ('Corporate Customer', 'Individual Customer')
        AND (annualrevenue IS NULL OR annualrevenue > 0))
"""

HUB_CONTACTS_SQL = """
SELECT md5(k) AS hash_key, k AS business_key, TIMESTAMP '2026-07-01 00:00:00' AS load_date,
       'CONTACTS' AS record_source
FROM (SELECT DISTINCT trim(contactid, ' ') AS k FROM contacts
      WHERE contactid IS NOT NULL AND trim(contactid, ' ') <> ''
        AND accountid IS NOT NULL AND trim(accountid, ' ') <> ''
        AND email IS NOT NULL AND trim(email, ' ') <> '' AND email LIKE '%@%.%')
"""

HUB_CUSTOMERS_SQL = """
SELECT md5(k) AS hash_key, k AS business_key, TIMESTAMP '2026-07-01 00:00:00' AS load_date,
       'CUSTOMERS' AS record_source
FROM (SELECT DISTINCT trim(customerid, ' ') AS k FROM customers
      WHERE customerid IS NOT NULL AND trim(customerid, ' ') <> '')
"""

HUB_USERS_SQL = """
SELECT md5(k) AS hash_key, k AS business_key, TIMESTAMP '2026-07-01 00:00:00' AS load_date,
       'USERS' AS record_source
FROM (SELECT DISTINCT trim(userid, ' ') AS k FROM users
      WHERE userid IS NOT NULL AND trim(userid, ' ') <> '')
"""

HUB_PRODUCTS_SQL = """
SELECT md5(k) AS hash_key, k AS business_key, TIMESTAMP '2026-07-01 00:00:00' AS load_date,
       'PRODUCTS' AS record_source
FROM (SELECT DISTINCT trim(productid, ' ') AS k FROM products
      WHERE productid IS NOT NULL AND trim(productid, ' ') <> '')
"""

HUB_STOCKLOCATIONS_SQL = """
SELECT md5(k) AS hash_key, k AS business_key, TIMESTAMP '2026-07-01 00:00:00' AS load_date,
       'STOCK_LOCATIONS' AS record_source
FROM (SELECT DISTINCT trim(locationid, ' ') AS k FROM stock_locations
      WHERE locationid IS NOT NULL AND trim(locationid, ' ') <> '')
"""

HUB_TASKS_SQL = """
SELECT md5(k) AS hash_key, k AS business_key, TIMESTAMP '2026-07-01 00:00:00' AS load_date,
       'TASKS' AS record_source
FROM (SELECT DISTINCT trim(taskid, ' ') AS k FROM tasks
      WHERE taskid IS NOT NULL AND trim(taskid, ' ') <> '')
"""

HUB_EMPLOYEES_SQL = """
SELECT md5(k) AS hash_key, k AS business_key, TIMESTAMP '2026-07-01 00:00:00' AS load_date,
       'EMPLOYEES' AS record_source
FROM (SELECT DISTINCT trim(employeeid, ' ') AS k FROM employees
      WHERE employeeid IS NOT NULL AND trim(employeeid, ' ') <> '')
"""
