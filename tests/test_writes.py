"""How batches combine with stored tables, through real Parquet writes."""

from __future__ import annotations

import datetime as dt

import pytest

from vaultsmith.plans.vault import APPEND, INSERT_NEW, UPSERT, UPSERT_EXISTING_ONLY, merge_into
from vaultsmith.session import fresh_folder
from vaultsmith.sources import store as stores
from vaultsmith.sources.store import TableStore

T1 = dt.datetime(2026, 7, 1)
T2 = dt.datetime(2026, 7, 2)


@pytest.fixture
def store(spark):
    return TableStore(spark, fresh_folder(spark, "writes-test"))


def rows(store, table, order="k"):
    return [tuple(r) for r in store.read(table).orderBy(order).collect()]


def batch(spark, data, schema="k string, v string, load_date timestamp"):
    return spark.createDataFrame(data, schema)


def test_insert_new_keeps_first_load_date(spark, store):
    merge_into(store, "hub", batch(spark, [("a", "x", T1), ("b", "x", T1)]), "r1", INSERT_NEW, "k")
    merge_into(store, "hub", batch(spark, [("b", "y", T2), ("c", "y", T2)]), "r2", INSERT_NEW, "k")
    assert rows(store, "hub") == [("a", "x", T1), ("b", "x", T1), ("c", "y", T2)]


def test_rerun_of_a_committed_run_changes_nothing(spark, store):
    b = batch(spark, [("a", "x", T1)])
    assert merge_into(store, "hub", b, "r1", INSERT_NEW, "k")
    assert not merge_into(store, "hub", b, "r1", INSERT_NEW, "k")
    assert rows(store, "hub") == [("a", "x", T1)]


def test_upsert_replaces_inserts_and_never_deletes(spark, store):
    merge_into(store, "sat", batch(spark, [("a", "x", T1), ("b", "x", T1)]), "r1", UPSERT, "k")
    merge_into(store, "sat", batch(spark, [("b", "y", T2), ("c", "y", T2)]), "r2", UPSERT, "k")
    assert rows(store, "sat") == [("a", "x", T1), ("b", "y", T2), ("c", "y", T2)]


def test_upsert_adds_columns_and_keeps_missing_ones(spark, store):
    first = spark.createDataFrame([("a", "r1", T1), ("b", "r1", T1)], "k string, role string, load_date timestamp")
    second = spark.createDataFrame([("b", "p2", T2), ("c", "p2", T2)], "k string, profile string, load_date timestamp")
    merge_into(store, "sat", first, "r1", UPSERT, "k")
    merge_into(store, "sat", second, "r2", UPSERT, "k")
    table = store.read("sat")
    assert table.columns == ["k", "role", "load_date", "profile"]
    assert [tuple(r) for r in table.orderBy("k").collect()] == [
        ("a", "r1", T1, None),
        ("b", "r1", T2, "p2"),
        ("c", None, T2, "p2"),
    ]


def test_upsert_existing_only_inserts_nothing(spark, store):
    merge_into(store, "sat", batch(spark, [("a", "x", T1), ("b", "x", T1)]), "r1", UPSERT, "k")
    merge_into(
        store, "sat", batch(spark, [("b", "y", T2), ("c", "y", T2)]), "r2", UPSERT_EXISTING_ONLY, "k"
    )
    assert rows(store, "sat") == [("a", "x", T1), ("b", "y", T2)]


def test_append_keeps_every_batch(spark, store):
    merge_into(store, "link", batch(spark, [("a", "x", T1)]), "r1", APPEND)
    merge_into(store, "link", batch(spark, [("a", "x", T2)]), "r2", APPEND)
    assert rows(store, "link", ["k", "load_date"]) == [("a", "x", T1), ("a", "x", T2)]


def test_uncommitted_folder_is_invisible(spark, store):
    merge_into(store, "hub", batch(spark, [("a", "x", T1)]), "r1", INSERT_NEW, "k")
    # A folder without a commit marker, as a stopped writer leaves it; the
    # bytes are made up for the test.
    path = f"{store.table_path('hub')}/batch_r2_deadbeef0000/part-00000.parquet"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(jpath, True)
    out.write(bytearray(b"PAR1 partial"))
    out.close()
    assert rows(store, "hub") == [("a", "x", T1)]
    assert not store.committed("hub", "r2")


def test_runs_count_in_the_order_they_were_committed(spark, store):
    merge_into(store, "sat", batch(spark, [("a", "late", T2)]), "r2", UPSERT, "k")
    merge_into(store, "sat", batch(spark, [("a", "early", T1), ("b", "early", T1)]), "r1", UPSERT, "k")
    assert [r[:2] for r in rows(store, "sat")] == [("a", "early"), ("b", "early")]
    merge_into(store, "sat", batch(spark, [("c", "x", T1)]), "a0", APPEND)
    assert [r[0] for r in rows(store, "sat")] == ["a", "b", "c"]


@pytest.fixture
def sliced(spark, store, monkeypatch):
    """A table of 400 keys in eight slices or more."""
    monkeypatch.setattr(stores, "SLICE_BYTES", 1000)
    merge_into(store, "sat", batch(spark, [(f"k{i}", "x", T1) for i in range(400)]), "r1", UPSERT, "k")
    merge_into(store, "sat", batch(spark, [("k0", "y", T2)]), "r2", UPSERT, "k")
    monkeypatch.setattr(stores, "SLICE_BYTES", 1 << 30)
    assert store.slice_count("sat") >= 8
    return store


def test_merge_rewrites_only_slices_with_keys_of_the_batch(spark, sliced):
    before, want = set(sliced.read("sat").inputFiles()), dict.fromkeys((f"k{i}" for i in range(400)), "x") | {"k0": "z", "new": "z"}
    for run, key in (("r3", "k0"), ("r4", "new")):
        merge_into(sliced, "sat", batch(spark, [(key, "z", T2)]), run, UPSERT, "k")
    after = set(sliced.read("sat").inputFiles())
    assert 1 <= len(before - after) <= 2 and len(before & after) >= 6
    assert {r.k: r.v for r in sliced.read("sat").collect()} == want and sliced.read("sat").count() == 401
    assert sliced.read("sat").columns == ["k", "v", "load_date"]


def test_slices_take_null_keys_new_columns_and_existing_keys(spark, sliced):
    merge_into(sliced, "sat", batch(spark, [(None, "z", T2), ("k1", "z", T2)]), "r3", UPSERT, "k")
    merge_into(sliced, "sat", batch(spark, [("unknown", "z", T2), ("k2", "z", T2)]), "r4", UPSERT_EXISTING_ONLY, "k")
    merge_into(sliced, "sat", spark.createDataFrame([("k3", 7)], "k string, n int"), "r5", UPSERT, "k")
    merge_into(sliced, "sat", spark.createDataFrame([("k4", T2)], "k string, load_date timestamp"), "r6", UPSERT, "k")
    table = sliced.read("sat")
    assert table.columns == ["k", "v", "load_date", "n"] and table.count() == 401
    assert {r.k for r in table.where("v = 'z'").collect()} == {None, "k1", "k2"}
    assert [tuple(r) for r in table.where("k in ('k3', 'k4')").orderBy("k").collect()] == [("k3", "x", T1, 7), ("k4", "x", T2, None)]


def test_replaced_tables_keep_their_slices(spark, sliced):
    count = sliced.slice_count("sat")
    merge_into(sliced, "sat", batch(spark, [("k9", "z", T2)]), "r3", UPSERT, "k")
    sliced.replace("sat", sliced.read("sat").where("k <> 'k0'"), "r4", "k")
    assert sliced.slice_count("sat") == count and len(sliced.versions("sat")) == 1
    assert sliced.read("sat").count() == 399 and sliced.committed("sat", "r3")
