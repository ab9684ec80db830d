"""Business reports that combine several sources, and the same-as link of people.

Hot products, accounts and employees are summed up before they meet a join, or
are spread by a second key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultsmith.functions.keys import hash_key
from vaultsmith.functions.text import trim_spaces
from vaultsmith.operators.audit import timestamp_literal
from vaultsmith.operators.groups import connected_components
from vaultsmith.plans.hubs import HUBS, hub_batch
from vaultsmith.plans.links import link_batch
from vaultsmith.plans.staging import passing_contacts, staged, stg_accounts
from vaultsmith.sources.catalog import source
from vaultsmith.sources.scratch import stored

# Tasks still to be done.
OPEN_TASKS = ("Not Started", "In Progress", "Deferred")


def least_rows(name: str, raw: DataFrame, *columns: str) -> DataFrame:
    """The id and ``columns`` of a source, one staged row per id.

    The row kept is the least in the order of the table's columns, nulls
    first. Columns behind the last one asked for cannot change the answer.
    """
    key, *others = (c for c, _ in source(name).all_columns)
    deciding = others[: max(others.index(c) for c in columns) + 1]
    least = staged(raw, name).groupBy(key).agg(F.min(F.struct(*deciding)).alias("least"))
    return least.select(key, *(F.col("least")[c].alias(c) for c in columns))


def blanks_as_nulls(raw: DataFrame) -> DataFrame:
    """``raw`` with every text trimmed, and null where nothing is left."""
    return raw.select(*(F.nullif(trim_spaces(name), F.lit("")).alias(name) if kind == "string" else name for name, kind in raw.dtypes))


def account_overview(accounts: DataFrame, contacts: DataFrame, tasks: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Per valid account its contacts, open tasks and the next day one is due.

    Tasks of an account are those related to it or to one of its contacts.
    """
    valid = stg_accounts(accounts, "2000-01-01 00:00:00").select("accountid", "accountname")
    people = passing_contacts(contacts).select(trim_spaces("accountid").alias("accountid"), trim_spaces("contactid").alias("contactid")).distinct()
    people = people.join(valid, "accountid", "left_semi")
    related = people.select("accountid", F.col("contactid").alias("relatedtoid")).union(valid.select("accountid", "accountid")).distinct()

    todo = staged(tasks, "tasks").where(F.col("status").isin(*OPEN_TASKS))
    day = F.lit(str(as_of)).cast("date")
    todo = todo.groupBy("relatedtoid", "taskid").agg(F.min(F.when(F.col("duedate") >= day, F.col("duedate"))).alias("due"))
    todo = todo.join(related, "relatedtoid").groupBy("accountid", "taskid").agg(F.min("due").alias("due"))
    todo = todo.groupBy("accountid").agg(F.count("*").alias("open_tasks"), F.min("due").alias("next_duedate"))
    counted = people.groupBy("accountid").agg(F.count("*").alias("contacts"))
    none = F.lit(0).cast("long")
    return valid.join(counted, "accountid", "left").join(todo, "accountid", "left").select(
        "accountid", "accountname", F.coalesce("contacts", none).alias("contacts"), F.coalesce("open_tasks", none).alias("open_tasks"), "next_duedate")


def product_stock_shortage(lines: DataFrame, orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products whose open orders ask for more than all locations have available."""
    wanted = least_rows("sales_order_lines", lines, "salesorderid", "productid", "quantity").where("quantity > 0 and productid <> ''")
    still_open = least_rows("sales_orders", orders, "status").where("status = 'Open'").select("salesorderid")
    demand = wanted.join(still_open, "salesorderid", "left_semi").groupBy("productid").agg(F.sum("quantity").alias("demand"))
    held = least_rows("inventory", inventory, "productid", "quantityonhand", "quantityreserved")
    held = held.where("quantityreserved between 0 and quantityonhand").groupBy("productid").agg(F.expr("sum(quantityonhand - quantityreserved)").alias("available"))
    both = demand.join(held, "productid", "left").withColumn("available", F.coalesce("available", F.lit(0).cast("long")))
    return both.select("productid", "demand", "available", F.expr("demand - available").alias("shortage")).where("shortage > 0")


def payroll_cost_by_department(payrolls: DataFrame, job_histories: DataFrame) -> DataFrame:
    """Monthly pay per department, by where an employee worked when the pay period ended.

    Payslips are summed per employee and day first, so the search for the
    department runs once for each such day. Without a department it is null.
    """
    paid = least_rows("payrolls", payrolls, "employeeid", "payperiodend", "grosspay", "netpay")
    paid = paid.where("employeeid <> '' and payperiodend is not null and grosspay > 0 and netpay > 0 and netpay <= grosspay")
    days = paid.groupBy("employeeid", "payperiodend").agg(F.count("*").alias("payslips"), F.sum("grosspay").alias("grosspay"), F.sum("netpay").alias("netpay"))

    jobs = staged(job_histories, "job_histories").where("departmentid <> '' and startdate is not null")
    jobs = jobs.groupBy("employeeid", "startdate", "enddate").agg(F.max(F.struct("jobhistoryid", "departmentid")).alias("job"))
    on_day = (days.employeeid == jobs.employeeid) & (jobs.startdate <= days.payperiodend) & (jobs.enddate.isNull() | (days.payperiodend <= jobs.enddate))
    placed = days.join(jobs, on_day, "left").groupBy(days.employeeid, days.payperiodend).agg(
        F.max(F.struct(jobs.startdate, jobs.job)).alias("latest"), *(F.any_value(days[c]).alias(c) for c in ("payslips", "grosspay", "netpay")))
    money = "decimal(28,2)"
    return placed.groupBy(F.col("latest.job.departmentid").alias("departmentid"), F.trunc("payperiodend", "month").alias("month")).agg(
        F.sum("payslips").alias("payslips"), F.count_distinct("employeeid").alias("employees"), F.sum("grosspay").cast(money).alias("grosspay"), F.sum("netpay").cast(money).alias("netpay"))


def categories_above(categories: DataFrame) -> DataFrame:
    """(categoryid, above) for every category and all it is part of, itself included.

    Each step doubles the distance covered, and rings end by themselves.
    """
    parents = least_rows("product_categories", categories, "parentcategoryid")
    direct = parents.where("parentcategoryid <> ''").select("categoryid", F.col("parentcategoryid").alias("above"))
    each = parents.select("categoryid").union(direct.select("above")).distinct()
    known, reached = 0, stored(direct.union(each.select("categoryid", "categoryid")).distinct(), "categories")
    while (now := reached.count()) > known:
        known = now
        further = reached.select(F.col("categoryid").alias("above"), F.col("above").alias("top"))
        reached = stored(reached.join(further, "above").select("categoryid", F.col("top").alias("above")).distinct(), "categories")
    return reached


def category_sales_rollup(lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly sales per category, with all that is sold in the categories below it."""
    sold = least_rows("sales_order_lines", lines, "salesorderid", "productid", "quantity", "subtotal").where("quantity > 0 and subtotal is not null")
    dated = least_rows("sales_orders", orders, "orderdate").where("orderdate is not null")
    sums = F.sum("subtotal").alias("amount"), F.count("*").alias("lines")
    by_product = sold.join(dated, "salesorderid").groupBy("productid", F.trunc("orderdate", "month").alias("month")).agg(*sums)
    placed = least_rows("products", products, "categoryid").where("categoryid <> ''")
    own = by_product.join(placed, "productid", "left").groupBy("categoryid", "month").agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))

    # A category that the category table lacks, or none, stands for itself alone.
    rolled = own.join(categories_above(categories), "categoryid", "left").withColumn("above", F.coalesce("above", "categoryid"))
    is_own = F.col("above").eqNullSafe(F.col("categoryid"))
    money = "decimal(28,2)"
    return rolled.groupBy(F.col("above").alias("categoryid"), "month").agg(
        F.coalesce(F.sum(F.when(is_own, F.col("amount"))), F.lit(0)).cast(money).alias("own_amount"), F.sum("amount").cast(money).alias("total_amount"), F.sum("lines").alias("lines"))


def same_as_people(sources: dict[str, DataFrame], load_ts: _dt.datetime | str) -> DataFrame:
    """Links each lead, contact and customer to the first record of the same person.

    Records that share an email, whatever its case, are one person, and so are
    records connected through others. ``sources`` holds the three raw tables.
    """
    record = F.struct("record_source", "business_key")
    emails = []
    for hub in ("hub_leads", "hub_contacts", "hub_customers"):
        raw, d = sources[HUBS[hub].source], HUBS[hub]
        rows = staged(raw, d.source).where(F.contains("email", F.lit("@"))).select(F.col(d.key).alias("business_key"), F.lower("email").alias("email")).distinct()
        keys = hub_batch(hub, raw, load_ts).select("business_key", "record_source")
        emails.append(rows.join(keys, "business_key").select("email", record.alias("record")))
    emails = emails[0].union(emails[1]).union(emails[2])
    shared = emails.groupBy("email").agg(F.min("record").alias("a"), F.max("record").alias("last")).where("a < last")
    links = emails.join(shared, "email").select("a", F.col("record").alias("b"))
    found = connected_components(links).where("node <> component")
    found = found.select("node.*", F.col("component.record_source").alias("master_source"), F.col("component.business_key").alias("master_business_key"))
    return found.select(
        "record_source", "business_key", hash_key("business_key").alias("hash_key"), "master_source", "master_business_key",
        hash_key("master_business_key").alias("master_hash_key"), timestamp_literal(load_ts).alias("load_date"))


def blank_as_null(raw: DataFrame) -> DataFrame:
    """The rows with their text trimmed, and null where nothing is left."""
    return raw.select(*(F.nullif(trim_spaces(c), F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in raw.dtypes))


def employee_month_snapshot(employees: DataFrame, job_histories: DataFrame, payrolls: DataFrame, reviews: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Each employee at the last twelve month ends before a day: job, department, latest pay and rating.

    Of entries with the same date the one with the greatest id counts. Payslips
    and reviews are reduced to one per month before they are carried forward.
    """
    first = F.trunc(F.lit(str(as_of)).cast("date"), "month")
    month_ends = F.array(*(F.date_sub(F.add_months(first, -i), 1) for i in range(12)))

    jobs = least_rows("job_histories", blank_as_null(job_histories), "employeeid", "jobid", "departmentid", "startdate", "enddate")
    in_force = F.filter(month_ends, lambda m: (F.col("startdate") <= m) & (F.col("enddate").isNull() | (m <= F.col("enddate"))))
    jobs = jobs.select("employeeid", F.explode(in_force).alias("month_end"), F.struct("startdate", "jobhistoryid", "jobid", "departmentid").alias("job"))
    slips = least_rows("payrolls", blank_as_null(payrolls), "employeeid", "payperiodend", "grosspay").where("grosspay > 0")
    rated = least_rows("performance_reviews", blank_as_null(reviews), "employeeid", "reviewperiodend", "overallrating").where("overallrating is not null")

    def known_from(day: str):
        return F.array_min(F.filter(month_ends, lambda m: F.col(day) <= m)).alias("month_end")

    slips = slips.select("employeeid", known_from("payperiodend"), F.struct("payperiodend", "payrollid", "grosspay").alias("pay"))
    rated = rated.select("employeeid", known_from("reviewperiodend"), F.struct("reviewperiodend", "reviewid", "overallrating").alias("review"))
    people = least_rows("employees", blank_as_null(employees), "hiredate").select("employeeid", F.explode(month_ends).alias("month_end"), "hiredate")

    entries = people.unionByName(jobs, True).unionByName(slips, True).unionByName(rated, True).where("employeeid is not null and month_end is not null")
    months = entries.groupBy("employeeid", "month_end").agg(*(F.max(c).alias(c) for c in ("hiredate", "job", "pay", "review")))
    so_far = Window.partitionBy("employeeid").orderBy("month_end")  # twelve rows each
    months = months.select("employeeid", "month_end", "hiredate", "job", F.max("pay").over(so_far).alias("pay"), F.max("review").over(so_far).alias("review"))
    return months.where("hiredate <= month_end").select(
        "employeeid", "month_end", "job.jobid", "job.departmentid", F.col("pay.grosspay").cast("decimal(18,2)").alias("grosspay"), F.col("review.overallrating").cast("bigint").alias("rating"))


def contact_accounts(contacts: DataFrame, accounts: DataFrame, load_ts: _dt.datetime | str) -> DataFrame:
    """The account of each delivered contact, null without one, for the history of accounts.

    It is the first by id of those that the contact is linked to.
    """
    hubs = {"hub_contacts": hub_batch("hub_contacts", contacts, load_ts), "hub_accounts": hub_batch("hub_accounts", accounts, load_ts)}
    linked = link_batch("link_contacts_accounts", {"contacts": contacts}, hubs, load_ts, str(load_ts)[:10])
    account = hubs["hub_accounts"].selectExpr("hash_key as account_hashkey", "business_key as accountid")
    first = linked.join(account, "account_hashkey").groupBy("contact_hashkey").agg(F.min("accountid").alias("accountid"))
    delivered = staged(contacts, "contacts").select("contactid").distinct().withColumn("contact_hashkey", hash_key(F.col("contactid")))
    return delivered.join(first, "contact_hashkey", "left").select("contactid", "accountid", timestamp_literal(load_ts).alias("load_date"))


def _days_of_month(start: str, end: str) -> Column:
    """The days of ``month`` from ``start`` to ``end`` (null: open), a bit for each."""
    return F.expr(f"shiftleft(1L, day(least({end}, last_day(month)))) - shiftleft(1L, day(greatest({start}, month)) - 1)")


def absence_days_by_department(requests: DataFrame, job_histories: DataFrame) -> DataFrame:
    """Days of approved leave per department and month, and how many employees took them.

    An employee's day counts once, however many requests cover it, for the
    department of the latest job then in force; without one that is null. The
    days of a month are the bits of one number, so long leave stays a few rows.
    """
    approved = least_rows("time_off_requests", blanks_as_nulls(requests), "employeeid", "startdate", "enddate", "status")
    approved = approved.where("status = 'Approved' and employeeid is not null and startdate < enddate")
    months = F.sequence(F.trunc("startdate", "month"), F.trunc("enddate", "month"), F.expr("interval 1 month"))
    leave = approved.select("employeeid", "startdate", "enddate", F.explode(months).alias("month"))
    leave = leave.groupBy("employeeid", "month").agg(F.bit_or(_days_of_month("startdate", "enddate")).alias("days"))
    jobs = least_rows("job_histories", blanks_as_nulls(job_histories), "employeeid", "startdate", "enddate", "departmentid")
    jobs = jobs.where("departmentid is not null and startdate is not null and (enddate is null or startdate <= enddate)")
    in_force = (leave.employeeid == jobs.employeeid) & (jobs.startdate <= F.last_day(leave.month)) & (jobs.enddate.isNull() | (leave.month <= jobs.enddate))
    held = leave.join(jobs, in_force).select(leave.employeeid, "month", "days", "startdate", "jobhistoryid", "departmentid", _days_of_month("startdate", "enddate").alias("held"))
    # The last row of each month takes the days on which no job was in force.
    held = held.union(leave.selectExpr("employeeid", "month", "days", "null", "null", "null", "-1L"))
    latest_first = Window.partitionBy("employeeid", "month").orderBy(F.desc_nulls_last("startdate"), F.desc_nulls_last("jobhistoryid"))
    later = F.coalesce(F.bit_or("held").over(latest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = held.withColumn("later", later).selectExpr("departmentid", "month", "employeeid", "bit_count(days & held & ~later) AS n").where("n > 0")
    return placed.groupBy("departmentid", "month", "employeeid").agg(F.sum("n").alias("n")).groupBy("departmentid", "month").agg(
        F.sum("n").alias("absence_days"), F.count("*").alias("employees"))


def purchase_orders_entered_twice(orders: DataFrame, suppliers: DataFrame, within: int = 7) -> DataFrame:
    """Orders that follow another of the same supplier and amount by at most ``within`` days.

    Orders are compared within spans of so many days, each with the last order
    of the span before. So a supplier who always bills the same amount is spread
    over many tasks.
    """
    orders = least_rows("purchase_orders", blanks_as_nulls(orders), "orderdate", "supplierid", "totalamount", "status")
    orders = orders.where("supplierid is not null and orderdate is not null and totalamount > 0 and not status <=> 'Cancelled'")
    alike = ["supplierid", "totalamount", "span"]
    span = F.floor(F.unix_date("orderdate") / within).alias("span")
    own = orders.select("supplierid", "totalamount", span, F.struct("orderdate", "purchaseorderid").alias("entry"), F.lit(True).alias("own"))
    last = own.groupBy(alike).agg(F.max("entry").alias("entry")).select("supplierid", "totalamount", F.col("span") + 1, "entry", F.lit(False))
    before = F.lag("entry").over(Window.partitionBy(alike).orderBy("entry"))
    apart = F.date_diff("entry.orderdate", "before.orderdate")
    twice = own.union(last).withColumn("before", before).where(F.col("own") & (apart <= within))
    names = least_rows("suppliers", blanks_as_nulls(suppliers), "suppliername")
    return twice.join(names, "supplierid", "left").select(
        "entry.purchaseorderid", F.col("before.purchaseorderid").alias("earlier_purchaseorderid"), "supplierid", "suppliername", "entry.orderdate", "totalamount", apart.alias("days_apart"))
