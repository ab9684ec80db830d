"""Loads the reporting layer of sales from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultsmith.jobs.common import DEFAULT_LOAD_TS, read
from vaultsmith.jobs.satellites import satellite_job
from vaultsmith.operators.audit import run_id
from vaultsmith.plans.sales_star import dimension, sales_facts
from vaultsmith.session import fresh_folder
from vaultsmith.sources.store import SNAPSHOT, TableStore

#: Each dimension with its satellite, the satellite's id and its own key.
DIMENSIONS = {
    "dim_customers": ("sat_customers_details", "customerid", "customer_key"),
    "dim_products": ("sat_products_details", "productid", "product_key"),
    "dim_salespeople": ("sat_users_details", "userid", "salesperson_key"),
}


def sales_star_load(spark: SparkSession, base_dir: str, load_ts=DEFAULT_LOAD_TS, root: str | None = None) -> DataFrame:
    """Writes ``fact_sales`` and its three dimensions, and returns the facts.

    The tables lie below ``root``, or in a fresh folder of the checkpoint root.
    Each load replaces them; repeating one with the same ``load_ts`` writes
    only what is missing. The facts take their keys from the stored dimensions.
    """
    store, run = TableStore(spark, root or fresh_folder(spark, "sales-star")), run_id(load_ts)
    for name, (satellite, id_column, key) in DIMENSIONS.items():
        if not store.committed(name, run):
            store.write(name, dimension(satellite_job(spark, base_dir, satellite, load_ts), id_column, key), run, SNAPSHOT)
    if not store.committed("fact_sales", run):
        facts = sales_facts(*(read(spark, base_dir, n) for n in ("sales_order_lines", "sales_orders")), *map(store.read, DIMENSIONS))
        store.write("fact_sales", facts, run, SNAPSHOT)
    return store.read("fact_sales")


SALES_STAR_LOAD_SQL = """
WITH l AS (
  SELECT nullif(trim(salesorderlineid, ' '), '') AS id, nullif(trim(salesorderid, ' '), '') AS o,
         nullif(trim(productid, ' '), '') AS p, quantity, unitprice, subtotal
  FROM sales_order_lines
), lines AS (
  SELECT * FROM l WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY o NULLS FIRST, p NULLS FIRST, quantity NULLS FIRST, unitprice NULLS FIRST, subtotal NULLS FIRST) = 1
), s AS (
  SELECT nullif(trim(salesorderid, ' '), '') AS id, orderdate, nullif(trim(customerid, ' '), '') AS c,
         nullif(trim(salespersonid, ' '), '') AS u, totalamount, nullif(trim(status, ' '), '') AS status
  FROM sales_orders
), orders AS (
  SELECT * FROM s WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY orderdate NULLS FIRST, c NULLS FIRST, u NULLS FIRST, totalamount NULLS FIRST, status NULLS FIRST) = 1
), dc AS (
  SELECT DISTINCT trim(customerid, ' ') AS id FROM customers
  WHERE trim(customerid, ' ') <> '' AND trim(customername, ' ') <> '' AND trim(customertype, ' ') IN ('Individual', 'Corporate')
), dp AS (
  SELECT DISTINCT trim(productid, ' ') AS id FROM products
  WHERE trim(productid, ' ') <> '' AND trim(productname, ' ') <> '' AND saleprice > 0 AND costprice > 0 AND saleprice >= costprice
), du AS (
  SELECT DISTINCT trim(userid, ' ') AS id FROM users
  WHERE trim(userid, ' ') <> '' AND trim(firstname, ' ') <> '' AND trim(lastname, ' ') <> '' AND trim(email, ' ') <> ''
)
SELECT lines.id, orderdate, status, coalesce(md5(dc.id), 'unknown') AS customer_key, coalesce(md5(dp.id), 'unknown') AS product_key,
       coalesce(md5(du.id), 'unknown') AS salesperson_key, quantity, unitprice, subtotal
FROM lines LEFT JOIN orders ON orders.id = lines.o
LEFT JOIN dc ON dc.id = c LEFT JOIN du ON du.id = u LEFT JOIN dp ON dp.id = p
"""
