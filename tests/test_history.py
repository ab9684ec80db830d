"""Histories keep each version of a row with the time it was valid."""

from __future__ import annotations

from vaultsmith.jobs.business import record_contact_accounts
from vaultsmith.operators.history import extend_history
from vaultsmith.sources.store import TableStore

COLUMNS = "id string, name string, city string, load_date timestamp_ntz, record_source string"


def _load(spark, history, day: int, *rows):
    batch = spark.createDataFrame([(*r, None, "T") for r in rows], COLUMNS)
    batch = batch.selectExpr("id", "name", "city", f"timestamp'2026-07-0{day}' as load_date", "record_source")
    return extend_history(history, batch, "id")


def _rows(history):
    day = "day({0}) as {0}".format
    return sorted(map(tuple, history.selectExpr("id", "name", "city", day("valid_from"), day("valid_to")).collect()), key=str)


def test_versions_over_three_loads(spark):
    first = _load(spark, None, 1, ("a", "Ann", None), ("b", "Bo", "Ulm"), ("c", "Cy", "Rom"))
    second = _load(spark, first, 2, ("a", "Ann", None), ("b", "Bo", None), ("d", "Di", "Ulm"))
    assert second.columns == ["id", "name", "city", "valid_from", "valid_to", "record_source"]
    expected = [("a", "Ann", None, 1, None), ("b", "Bo", "Ulm", 1, 2), ("b", "Bo", None, 2, None), ("c", "Cy", "Rom", 1, None), ("d", "Di", "Ulm", 2, None)]
    assert _rows(second) == sorted(expected, key=str)
    again = _load(spark, second, 3, ("a", "Ann", None), ("b", "Bo", None), ("d", "Di", "Ulm"))
    assert _rows(again) == _rows(second)
    back = _load(spark, again, 4, ("b", "Bo", "Ulm"))
    assert ("b", "Bo", None, 2, 4) in _rows(back) and ("b", "Bo", "Ulm", 4, None) in _rows(back)


def test_accounts_of_contacts_over_loads(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    accounts = spark.createDataFrame([(a, a, "Corporate Customer", "1") for a in ("x", "y")], "accountid string, accountname string, accounttype string, phone string")
    accounts = accounts.selectExpr("*", "null as industry", "cast(null as decimal(18,2)) as annualrevenue", "null as billingaddress")

    def load(day: int, *rows):
        contacts = spark.createDataFrame([(c, a, "a@b.c") for c, a in rows], "contactid string, accountid string, email string")
        periods = record_contact_accounts(store, contacts.selectExpr("*", "'A' as firstname", "'B' as lastname", "'1' as phone"), accounts, f"2026-07-0{day} 00:00:00")
        return sorted(map(tuple, periods.selectExpr("contactid", "accountid", "day(valid_from)", "day(valid_to)").collect()), key=str)

    assert load(1, ("a", "y"), (" a", "x"), ("b", "x"), ("c", None), ("d", "y")) == [("a", "x", 1, None), ("b", "x", 1, None), ("d", "y", 1, None)]
    moved = [("a", "x", 1, 2), ("a", "y", 2, None), ("b", "x", 1, 2), ("c", "x", 2, None), ("d", "y", 1, None)]
    assert load(2, ("a", "y"), ("b", "gone"), ("c", "x")) == moved
    assert load(2, ("a", "x")) == moved  # the same load again
    assert ("b", "x", 3, None) in load(3, ("b", "x"))
