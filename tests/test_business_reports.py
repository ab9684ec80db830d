"""Reports on leave and purchase orders, on hand-written rows."""

from __future__ import annotations

from vaultsmith.plans.business import absence_days_by_department, purchase_orders_entered_twice


def test_leave_counts_each_day_once(spark):
    requests = [("1", "e", "2026-01-30", "2026-02-02", "Approved"), ("2", "e ", "2026-02-01", "2026-02-03", "Approved"), ("3", "e", "2026-03-01", "2026-03-09", "Rejected"),
                ("4", "f", "2026-02-01", "2026-02-02", "Approved"), ("5", " ", "2026-02-01", "2026-02-02", "Approved"), ("6", "f", "2026-02-05", "2026-02-05", "Approved")]
    requests = spark.createDataFrame(requests, "requestid string, employeeid string, a string, b string, status string").selectExpr(
        "requestid", "employeeid", "cast(null as date) requestdate", "date(a) startdate", "date(b) enddate", "'Vacation' timeofftype", "status")
    jobs = [("1", "e", "2020-01-01", None, "old"), ("2", "e", "2026-02-01", "2026-02-02", "new"), ("3", "e", "2026-02-01", None, " ")]
    jobs = spark.createDataFrame(jobs, "jobhistoryid string, employeeid string, a string, b string, departmentid string").selectExpr(
        "jobhistoryid", "employeeid", "'j' jobid", "date(a) startdate", "date(b) enddate", "departmentid")
    found = {(r.departmentid, r.month.month): (r.absence_days, r.employees) for r in absence_days_by_department(requests, jobs).collect()}
    assert found == {("old", 1): (2, 1), ("new", 2): (2, 1), ("old", 2): (1, 1), (None, 2): (2, 1)}


def test_long_leave_is_spread_by_month_not_by_day(spark):
    requests = spark.sql("SELECT '1' requestid, 'e' employeeid, date'2024-01-31' startdate, date'2024-12-31' enddate, 'Approved' status")
    requests = requests.selectExpr("requestid", "employeeid", "cast(null as date) requestdate", "startdate", "enddate", "'Sick' timeofftype", "status")
    jobs = spark.sql("SELECT * FROM VALUES ('1', 'e', 'j', date'2024-03-01', date'2024-03-31', 'a'), ('2', 'e', 'j', date'2024-03-10', date'2024-03-12', 'b'), "
                     "('3', 'e', 'j', date'2024-03-12', date'2024-03-12', 'a'), ('4', 'e', 'j', date'2024-03-20', date'2024-03-01', 'c') AS t(jobhistoryid, employeeid, jobid, startdate, enddate, departmentid)")
    report = absence_days_by_department(requests, jobs)
    found = {(r.departmentid, r.month.month): (r.absence_days, r.employees) for r in report.collect()}
    days = {1: 1, 2: 29, 4: 30, 5: 31, 6: 30, 7: 31, 8: 31, 9: 30, 10: 31, 11: 30, 12: 31}
    assert found == {("a", 3): (29, 1), ("b", 3): (2, 1)} | {(None, m): (n, 1) for m, n in days.items()}
    assert "INTERVAL '1' MONTH" in report._jdf.queryExecution().analyzed().toString().upper()


def test_orders_entered_twice(spark):
    orders = [("a", "2026-01-07", "s", 5, "Open"), ("b", "2026-01-14", "s", 5, None), ("c", "2026-01-22", "s", 5, "Open"), ("d", "2026-01-22", "s", 5, "Open"),
              ("e", "2026-01-23", "s", 5, "Cancelled"), ("f", "2026-01-23", "S", 5, "Open"), ("g", "2026-01-23", "s", 6, "Open"), ("h", "2026-01-08", None, 5, "Open"), ("i", "1969-12-30", "t", 1, ""), ("j", "1970-01-02", "t", 1, "")]
    orders = spark.createDataFrame(orders, "purchaseorderid string, day string, supplierid string, n int, status string").selectExpr(
        "purchaseorderid", "date(day) orderdate", "supplierid", "cast(n as decimal(18,2)) totalamount", "status")
    suppliers = spark.createDataFrame([("s", "Sun", "", "", "")], "supplierid string, suppliername string, email string, phone string, address string")
    found = sorted((r.purchaseorderid, r.earlier_purchaseorderid, r.suppliername, r.days_apart) for r in purchase_orders_entered_twice(orders, suppliers).collect())
    assert found == [("b", "a", "Sun", 7), ("d", "c", "Sun", 0), ("j", "i", None, 3)]
