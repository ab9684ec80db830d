"""The reporting layer of sales: no line is lost or doubled, and every key exists."""

from __future__ import annotations

import pytest

from helpers import data_dir
from vaultsmith.jobs.sales_star import DIMENSIONS, sales_star_load
from vaultsmith.plans.sales_star import UNKNOWN, dimension, sales_facts
from vaultsmith.sources.store import TableStore


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_key_exists_once_in_its_dimension(spark, tmp_path, scale):
    facts = sales_star_load(spark, data_dir(scale), root=str(tmp_path))
    lines = spark.read.parquet(f"{data_dir(scale)}/sales_order_lines.parquet").where("trim(salesorderlineid) <> ''")
    assert facts.count() == lines.selectExpr("trim(salesorderlineid)").distinct().count()
    for name, (_, id_column, key) in DIMENSIONS.items():
        rows = TableStore(spark, str(tmp_path)).read(name)
        assert rows.count() == rows.select(key).distinct().count() and rows.where(f"{key} = '{UNKNOWN}' and {id_column} is null").count() == 1
        assert facts.join(rows, key, "left_anti").isEmpty()
    again = sales_star_load(spark, data_dir(scale), root=str(tmp_path))
    assert again.inputFiles() == facts.inputFiles()


def test_lines_without_order_product_or_people(spark):
    names = lambda column, *ids: spark.createDataFrame([(i,) for i in ids], f"{column} string")
    customers, people = dimension(names("customerid", "c"), "customerid", "customer_key"), dimension(names("userid", "u"), "userid", "salesperson_key")
    products = dimension(names("productid", "p"), "productid", "product_key")
    orders = spark.createDataFrame([(" o1", None, "c", "C", None, " "), ("o2", None, "gone", "u ", None, "Open")],
                                   "salesorderid string, orderdate date, customerid string, salespersonid string, totalamount decimal(18,2), status string")
    lines = [("1", "o1", "p", 1), ("2", "o2", "P", 2), ("3", "none", " p ", 3), ("4", None, None, 4), ("5", " ", "z", 6), ("5 ", None, "p", 5), (" ", "o1", "p", 7)]
    lines = spark.createDataFrame([(*row, None, None) for row in lines],
                                  "salesorderlineid string, salesorderid string, productid string, quantity long, unitprice decimal(18,2), subtotal decimal(18,2)")
    found = {r.salesorderlineid: r for r in sales_facts(lines, orders, customers, products, people).collect()}
    held = {line: tuple(key != UNKNOWN for key in (r.customer_key, r.product_key, r.salesperson_key)) for line, r in found.items()}
    no = False
    assert held == {"1": (True, True, no), "2": (no, no, True), "3": (no, True, no), "4": (no, no, no), "5": (no, True, no)}
    assert (found["1"].status, found["2"].status, found["5"].quantity) == (None, "Open", 5)  # a blank order counts as none, so the product decides
