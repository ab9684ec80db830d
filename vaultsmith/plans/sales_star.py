"""The reporting layer of sales: facts per order line, and the dimensions they point to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.keys import hash_key
from vaultsmith.plans.business import blanks_as_nulls, least_rows

#: Stands for what a line or its order doesn't name, or names but no dimension holds.
UNKNOWN = "unknown"


def dimension(satellite: DataFrame, id_column: str, key: str) -> DataFrame:
    """The rows of a satellite with a key each, and one row for what is unknown."""
    rows = satellite.select(hash_key(F.col(id_column)).alias(key), *satellite.columns)
    unknown = satellite.sparkSession.range(1).select(F.lit(UNKNOWN).alias(key))
    return rows.unionByName(unknown, allowMissingColumns=True)


def _with_key(rows: DataFrame, named: str, dimension: DataFrame, id_column: str, key: str) -> DataFrame:
    """``rows`` with the key of what they name in a column."""
    held = dimension.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias(named), key)
    return rows.join(held, named, "left").withColumn(key, F.coalesce(key, F.lit(UNKNOWN)))


def sales_facts(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, salespeople: DataFrame) -> DataFrame:
    """One row per order line, with keys that all exist in the given dimensions.

    Customers and salespeople are looked up once per order, before the lines
    join. A line without a known order keeps its product and amounts.
    """
    orders = least_rows("sales_orders", blanks_as_nulls(orders), "orderdate", "customerid", "salespersonid", "status")
    orders = _with_key(orders, "customerid", customers, "customerid", "customer_key")
    orders = _with_key(orders, "salespersonid", salespeople, "userid", "salesperson_key")
    lines = least_rows("sales_order_lines", blanks_as_nulls(lines), "salesorderid", "productid", "quantity", "unitprice", "subtotal")
    facts = _with_key(lines, "productid", products, "productid", "product_key").join(orders, "salesorderid", "left")
    known = lambda key: F.coalesce(key, F.lit(UNKNOWN)).alias(key)
    return facts.select("salesorderlineid", "orderdate", "status", known("customer_key"), "product_key", known("salesperson_key"), "quantity", "unitprice", "subtotal")
