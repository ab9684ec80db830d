"""Satellite jobs: the current valid attributes of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultsmith.jobs.common import DEFAULT_AS_OF, DEFAULT_LOAD_TS, hubs_from, read_many, write_target
from vaultsmith.plans.hubs import HUBS
from vaultsmith.plans.satellites import (
    SATELLITES,
    satellite_batch,
    satellite_hubs,
    satellite_lookups,
)
from vaultsmith.sources.lookups import lookup_table


def satellite_job(
    spark: SparkSession,
    base_dir: str,
    name: str,
    load_ts=DEFAULT_LOAD_TS,
    as_of=DEFAULT_AS_OF,
    lookups: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One satellite's batch from the raw tables of ``base_dir``.

    Lookup tables default to the built-in lists of allowed values.
    """
    d = SATELLITES[name]
    hub_names = satellite_hubs(name)
    sources = read_many(spark, base_dir, sorted({d.source} | {HUBS[h].source for h in hub_names}))
    hubs = hubs_from(sources, hub_names, load_ts)
    lookups = dict(lookups or {})
    for n in satellite_lookups(name):
        lookups.setdefault(n, lookup_table(spark, n))
    return satellite_batch(name, sources[d.source], hubs, lookups, load_ts, as_of)


def _job(name: str):
    def job(spark: SparkSession, base_dir: str, load_ts=DEFAULT_LOAD_TS, root=None) -> DataFrame:
        return write_target(spark, name, satellite_job(spark, base_dir, name, load_ts), load_ts, root)

    job.__name__ = name
    job.__doc__ = f"The {name} satellite batch from the raw tables."
    return job


sat_accounts_details = _job("sat_accounts_details")
sat_contacts_details = _job("sat_contacts_details")
sat_customers_details = _job("sat_customers_details")
sat_products_details = _job("sat_products_details")
sat_stocklocations_details = _job("sat_stocklocations_details")
sat_tasks_details = _job("sat_tasks_details")
sat_users_details = _job("sat_users_details")


SAT_ACCOUNTS_DETAILS_SQL = """
WITH passing AS (
  SELECT trim(accountid, ' ') AS accountid, trim(accounttype, ' ') AS accounttype,
         trim(industry, ' ') AS industry, annualrevenue, trim(phone, ' ') AS phonenumber,
         trim(billingaddress, ' ') AS address
  FROM accounts
  WHERE accountid IS NOT NULL AND trim(accountid, ' ') <> ''
    AND phone IS NOT NULL AND trim(phone, ' ') <> ''
    AND trim(accounttype, ' ') IN ('Corporate Customer', 'Individual Customer')
    AND annualrevenue > 0
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY accountid
    ORDER BY accounttype NULLS FIRST, industry NULLS FIRST, annualrevenue NULLS FIRST,
             phonenumber NULLS FIRST, address NULLS FIRST) AS rn
  FROM passing
)
SELECT accountid, accounttype, industry, annualrevenue, phonenumber, address,
       TIMESTAMP '2026-07-01 00:00:00' AS load_date, 'ACCOUNTS' AS record_source
FROM ranked WHERE rn = 1
"""

SAT_CONTACTS_DETAILS_SQL = r"""
WITH ha AS (
  SELECT DISTINCT trim(accountid, ' ') AS k FROM accounts
  WHERE accountid IS NOT NULL AND trim(accountid, ' ') <> ''
    AND phone IS NOT NULL AND trim(phone, ' ') <> ''
    AND trim(accounttype, ' ') IN ('Corporate Customer', 'Individual Customer')
    AND (annualrevenue IS NULL OR annualrevenue > 0)
), passing AS (
  SELECT trim(contactid, ' ') AS contactid, trim(firstname, ' ') AS firstname,
         trim(lastname, ' ') AS lastname,
         trim(firstname, ' ') || ' ' || trim(lastname, ' ') AS contactname,
         trim(email, ' ') AS email, trim(phone, ' ') AS phonenumber,
         trim(mailingaddress, ' ') AS address, trim(title, ' ') AS position
  FROM contacts
  WHERE contactid IS NOT NULL AND trim(contactid, ' ') <> ''
    AND accountid IS NOT NULL AND trim(accountid, ' ') <> ''
    AND email IS NOT NULL AND trim(email, ' ') <> ''
    AND accountid IN (SELECT k FROM ha)
    AND regexp_full_match(trim(email, ' '), '[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\.[A-Za-z]{2,}')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY contactid
    ORDER BY firstname NULLS FIRST, lastname NULLS FIRST, contactname NULLS FIRST,
             email NULLS FIRST, phonenumber NULLS FIRST, address NULLS FIRST,
             position NULLS FIRST) AS rn
  FROM passing
)
SELECT contactid, firstname, lastname, contactname, email, phonenumber, address, position,
       TIMESTAMP '2026-07-01 00:00:00' AS load_date, 'CONTACTS' AS record_source
FROM ranked WHERE rn = 1
"""

SAT_CUSTOMERS_DETAILS_SQL = """
WITH passing AS (
  SELECT trim(customerid, ' ') AS customerid, trim(customername, ' ') AS customername,
         trim(customertype, ' ') AS customertype, trim(email, ' ') AS contactinformation,
         trim(address, ' ') AS address
  FROM customers
  WHERE customerid IS NOT NULL AND trim(customerid, ' ') <> ''
    AND customername IS NOT NULL AND trim(customername, ' ') <> ''
    AND trim(customertype, ' ') IN ('Individual', 'Corporate')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customerid
    ORDER BY customername NULLS FIRST, customertype NULLS FIRST,
             contactinformation NULLS FIRST, address NULLS FIRST) AS rn
  FROM passing
)
SELECT customerid, customername, customertype, contactinformation, address,
       TIMESTAMP '2026-07-01 00:00:00' AS load_date, 'CUSTOMERS' AS record_source
FROM ranked WHERE rn = 1
"""

SAT_PRODUCTS_DETAILS_SQL = """
WITH passing AS (
  SELECT trim(productid, ' ') AS productid, trim(productname, ' ') AS productname,
         trim(productcode, ' ') AS productcode, trim(categoryid, ' ') AS categoryid,
         saleprice, costprice, trim(description, ' ') AS description,
         trim(uom, ' ') AS unitofmeasure
  FROM products
  WHERE productid IS NOT NULL AND trim(productid, ' ') <> ''
    AND productname IS NOT NULL AND trim(productname, ' ') <> ''
    AND saleprice > 0 AND costprice > 0 AND saleprice >= costprice
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY productid
    ORDER BY productname NULLS FIRST, productcode NULLS FIRST, categoryid NULLS FIRST,
             saleprice NULLS FIRST, costprice NULLS FIRST, description NULLS FIRST,
             unitofmeasure NULLS FIRST) AS rn
  FROM passing
)
SELECT productid, productname, productcode, categoryid, saleprice, costprice, description,
       unitofmeasure, TIMESTAMP '2026-07-01 00:00:00' AS load_date, 'PRODUCTS' AS record_source
FROM ranked WHERE rn = 1
"""

SAT_STOCKLOCATIONS_DETAILS_SQL = """
WITH passing AS (
  SELECT trim(locationid, ' ') AS locationid, trim(locationname, ' ') AS locationname,
         trim(locationtype, ' ') AS locationtype, trim(address, ' ') AS address
  FROM stock_locations
  WHERE locationid IS NOT NULL AND trim(locationid, ' ') <> ''
    AND locationname IS NOT NULL AND trim(locationname, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY locationid
    ORDER BY locationname NULLS FIRST, locationtype NULLS FIRST, address NULLS FIRST) AS rn
  FROM passing
)
SELECT locationid, locationname, locationtype, address,
       TIMESTAMP '2026-07-01 00:00:00' AS load_date, 'STOCK_LOCATIONS' AS record_source
FROM ranked WHERE rn = 1
"""

SAT_TASKS_DETAILS_SQL = """
WITH hu AS (
  SELECT DISTINCT trim(userid, ' ') AS k FROM users
  WHERE userid IS NOT NULL AND trim(userid, ' ') <> ''
), passing AS (
  SELECT trim(taskid, ' ') AS taskid, trim(subject, ' ') AS subject,
         trim(status, ' ') AS status, trim(priority, ' ') AS priority, duedate,
         trim(relatedtoid, ' ') AS relatedentityid, trim(description, ' ') AS description
  FROM tasks
  WHERE taskid IS NOT NULL AND trim(taskid, ' ') <> ''
    AND trim(ownerid, ' ') IN (SELECT k FROM hu)
    AND trim(status, ' ') IN ('Not Started', 'In Progress', 'Completed', 'Deferred')
    AND (duedate IS NULL OR duedate >= DATE '2026-07-01')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY taskid
    ORDER BY subject NULLS FIRST, status NULLS FIRST, priority NULLS FIRST,
             duedate NULLS FIRST, relatedentityid NULLS FIRST, description NULLS FIRST) AS rn
  FROM passing
)
SELECT taskid, subject, status, priority, duedate, relatedentityid, description,
       TIMESTAMP '2026-07-01 00:00:00' AS load_date, 'TASKS' AS record_source
FROM ranked WHERE rn = 1
"""

SAT_USERS_DETAILS_SQL = """
WITH passing AS (
  SELECT trim(userid, ' ') AS userid,
         trim(firstname, ' ') || ' ' || trim(lastname, ' ') AS username,
         trim(email, ' ') AS email, trim(role, ' ') AS userrole, trim(profile, ' ') AS profile
  FROM users
  WHERE userid IS NOT NULL AND trim(userid, ' ') <> ''
    AND firstname IS NOT NULL AND trim(firstname, ' ') <> ''
    AND lastname IS NOT NULL AND trim(lastname, ' ') <> ''
    AND email IS NOT NULL AND trim(email, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY userid
    ORDER BY username NULLS FIRST, email NULLS FIRST, userrole NULLS FIRST,
             profile NULLS FIRST) AS rn
  FROM passing
)
SELECT userid, username, email, userrole, profile,
       TIMESTAMP '2026-07-01 00:00:00' AS load_date, 'USERS' AS record_source
FROM ranked WHERE rn = 1
"""

SAT_LEADS_DETAILS_SQL = """
WITH passing AS (
  SELECT trim(leadid, ' ') AS leadid, trim(firstname, ' ') AS firstname,
         trim(lastname, ' ') AS lastname,
         trim(firstname, ' ') || ' ' || trim(lastname, ' ') AS contactname,
         trim(company, ' ') AS company, trim(email, ' ') AS email, trim(phone, ' ') AS phonenumber,
         trim(status, ' ') AS leadstatus, trim(source, ' ') AS source
  FROM leads
  WHERE leadid IS NOT NULL AND trim(leadid, ' ') <> ''
    AND trim(trim(firstname, ' ') || ' ' || trim(lastname, ' '), ' ') <> ''
    AND email IS NOT NULL AND trim(email, ' ') <> ''
    AND trim(ownerid, ' ') IN (SELECT trim(userid, ' ') FROM users
                               WHERE userid IS NOT NULL AND trim(userid, ' ') <> '')
    AND trim(status, ' ') IN ('New', 'Contacted', 'Qualified', 'Lost')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY leadid
    ORDER BY firstname NULLS FIRST, lastname NULLS FIRST, contactname NULLS FIRST,
             company NULLS FIRST, email NULLS FIRST, phonenumber NULLS FIRST,
             leadstatus NULLS FIRST, source NULLS FIRST) AS rn
  FROM passing
)
SELECT * EXCLUDE (rn), TIMESTAMP '2026-07-01 00:00:00' AS load_date, 'LEADS' AS record_source
FROM ranked WHERE rn = 1
"""

SAT_PRODUCTCATEGORIES_DETAILS_SQL = """
WITH passing AS (
  SELECT trim(categoryid, ' ') AS categoryid, trim(categoryname, ' ') AS categoryname,
         trim(parentcategoryid, ' ') AS parentcategoryid
  FROM product_categories
  WHERE categoryid IS NOT NULL AND trim(categoryid, ' ') <> ''
    AND categoryname IS NOT NULL AND trim(categoryname, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY categoryid ORDER BY categoryname NULLS FIRST, parentcategoryid NULLS FIRST) AS rn
  FROM passing
)
SELECT * EXCLUDE (rn), TIMESTAMP '2026-07-01 00:00:00' AS load_date,
       'PRODUCTCATEGORIES' AS record_source
FROM ranked WHERE rn = 1
"""
