"""Erasing people, tidying after many loads, and text exports."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest

from helpers import data_dir
from vaultsmith.jobs.common import CORE_SOURCES, read_many
from vaultsmith.jobs.text_exports import QUARANTINE, load_text_export
from vaultsmith.plans.vault import VaultLoad
from vaultsmith.session import fresh_folder
from vaultsmith.sources import store as stores
from vaultsmith.sources.lookups import default_lookups
from vaultsmith.sources.store import TableStore


def load(spark, folder, load_ts="2026-07-01 00:00:00"):
    job = VaultLoad(TableStore(spark, folder), read_many(spark, data_dir("sf0.001"), CORE_SOURCES), load_ts, "2026-07-01", default_lookups(spark))
    job.run()
    return job


def counts(rows):
    return {r[0]: (r[1], r[2]) for r in rows.collect()}


@pytest.fixture
def vault(spark):
    return load(spark, fresh_folder(spark, "vault"))


def test_folders_of_other_processes_are_left(spark, monkeypatch):
    store = TableStore(spark, fresh_folder(spark, "vault"))
    other = store.write("numbers", spark.range(5), "run1", stores.BATCH)
    monkeypatch.setattr(stores, "_written", set())
    assert store.replace("numbers", store.read("numbers").where("id > 2"), "run2") == [other]
    assert store.read("numbers").count() == 2 and glob.glob(f"{other}/*.parquet") and store.committed("numbers", "run1")


def test_text_export_sets_malformed_values_aside(spark):
    good = ("A1", "2024-02-29", " C1 ", "", "-12.5", "Open")
    rows = [good, good, ("A2", "2025-02-29", "C", "U", "1e3", " "), (None, "29.02.2024", None, None, "12,50", None), ("A3", None, "C", "U", "12.345", "x"),
            ("A4", " 2024-01-01 ", "C", "U", "+1", "x"), ("A5", "2024-01-01 00:00:00", "C", "U", "٣", "x"), ("A6", "  ", "C", "U", "12345678901234567890", "x")]
    raw = spark.createDataFrame(rows, "salesorderid string, orderdate string, customerid string, salespersonid string, totalamount string, status string")
    root = fresh_folder(spark, "export")
    found = sorted(map(tuple, load_text_export(raw, "sales_orders", root=root).collect()), key=str)
    kept = ("A1", dt.date(2024, 2, 29), "C1", None, Decimal("-12.50"), "Open", [])
    both, day, amount = ["orderdate", "totalamount"], dt.date(2024, 1, 1), ["totalamount"]
    assert found == sorted([kept, kept, ("A2", None, "C", "U", None, None, both), (None, None, None, None, None, None, both), ("A3", None, "C", "U", None, "x", amount),
                            ("A4", day, "C", "U", None, "x", amount), ("A5", None, "C", "U", None, "x", both), ("A6", None, "C", "U", None, "x", amount)], key=str)
    bad = {(r.row_id, r.column_name, r.value) for r in TableStore(spark, root).read(QUARANTINE).collect()}
    assert {("A2", "orderdate", "2025-02-29"), (None, "totalamount", "12,50"), ("A4", "totalamount", "+1")} <= bad and len(bad) == 9
    assert load_text_export(raw, "sales_orders", root=root).count() == len(rows)
