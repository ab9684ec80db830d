"""Generic operators on small made-up rows, including hot keys and nulls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultsmith.operators import links
from vaultsmith.operators.dedup import one_per_key
from vaultsmith.operators.hubs import hub
from vaultsmith.operators.links import Role, pair_link, pairs_through, row_link
from vaultsmith.operators.satellites import optional_parent, require_listed
from vaultsmith.operators.writes import insert_new, upsert
from vaultsmith.sources.lookups import lookup_table

TS = dt.datetime(2026, 7, 1)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_one_per_key_does_not_depend_on_partitioning(spark):
    data = [(f"k{i % 7}", f"v{(i * 13) % 11}", None if i % 5 == 0 else i) for i in range(200)]
    df = spark.createDataFrame(data, "k string, v string, n int")
    want = rows(one_per_key(df, "k"))
    assert len(want) == 7
    for shaped in (df.repartition(9), df.coalesce(1), df.repartition(3, "v")):
        assert rows(one_per_key(shaped, "k")) == want


def test_one_per_key_takes_the_smallest_row_nulls_first(spark):
    df = spark.createDataFrame(
        [("a", "y", 1), ("a", None, 5), ("a", "x", 2), ("b", "z", None), ("b", "z", 0)],
        "k string, v string, n int",
    )
    assert rows(one_per_key(df, "k")) == [("a", None, 5), ("b", "z", None)]


def test_hub_collapses_a_hot_key(spark):
    # A third of the rows carry one key, some padded; made up for the test.
    data = [("HOT",)] * 100 + [(" HOT ",)] * 50 + [(f"K{i}",) for i in range(150)] + [(None,), ("  ",)]
    df = spark.createDataFrame(data, "id string")
    out = hub(df, "id", "SRC", TS)
    assert out.count() == 151
    assert out.where(F.col("business_key") == "HOT").count() == 1


def test_pair_link_reduces_to_distinct_pairs(spark):
    rows_ = spark.createDataFrame(
        [("C1", "U1")] * 60 + [("C1", "U2"), ("C2", "U1"), ("C9", "U1"), (None, "U1")],
        "c string, u string",
    )
    hub_c = hub(spark.createDataFrame([("C1",), ("C2",)], "id string"), "id", "C", TS)
    hub_u = hub(spark.createDataFrame([("U1",), ("U2",)], "id string"), "id", "U", TS)
    out = pair_link(rows_, [Role("c", "customer", hub_c), Role("u", "user", hub_u)], "S", TS)
    assert out.count() == 3
    assert out.select("link_hashkey").distinct().count() == 3


def test_row_link_keeps_one_row_per_id(spark):
    rows_ = spark.createDataFrame(
        [("O1", "C1"), ("O1", "C2"), ("O2", "C1"), ("O3", "C9")], "o string, c string"
    )
    hub_c = hub(spark.createDataFrame([("C1",), ("C2",)], "id string"), "id", "C", TS)
    out = row_link(rows_, ["o"], "k", [Role("c", "customer", hub_c)], "S", TS)
    assert out.count() == 2


def test_optional_parent_keeps_nulls_and_known_keys(spark):
    df = spark.createDataFrame([("a", "E1"), ("b", None), ("c", "E9")], "id string, m string")
    emp = hub(spark.createDataFrame([("E1",)], "id string"), "id", "E", TS)
    assert sorted(r.id for r in optional_parent(df, F.col("m"), emp).collect()) == ["a", "b"]


def test_lookup_keeps_listed_values_only(spark):
    df = spark.createDataFrame(
        [("t1", "Completed"), ("t2", "Waiting"), ("t3", None), ("t4", "Deferred")],
        "id string, status string",
    )
    listed = rows(require_listed(df, F.col("status"), lookup_table(spark, "task_statuses")))
    assert listed == [("t1", "Completed"), ("t4", "Deferred")]


def test_insert_adds_unseen_and_null_keys(spark):
    target = spark.createDataFrame([(f"k{i}", 1) for i in range(50)], "k string, v int")
    batch = spark.createDataFrame([("k3", 2), ("k77", 2), (None, 2)], "k string, v int")
    assert rows(insert_new(target, batch, "k"), "k") == [(None, 2), ("k77", 2)]


def test_upsert_keeps_rows_with_null_keys_apart(spark):
    target = spark.createDataFrame([(None, "old"), ("a", "old")], "k string, v string")
    batch = spark.createDataFrame([(None, "new"), ("a", "new")], "k string, v string")
    assert sorted(rows(upsert(target, batch, "k")), key=str) == sorted(
        [(None, "old"), (None, "new"), ("a", "new")], key=str
    )


def test_pairs_through_ids_on_many_rows(spark, monkeypatch):
    monkeypatch.setattr(links, "LARGE_ID_PAIRS", 50)
    monkeypatch.setattr(links, "BLOCK_VALUES", 4)
    # Two blank ids and one other stand on many rows of both sides and share values; rows repeat, and some ids are null.
    left = [(i, f"a{n % 23}") for i, of in (("", 30), (" ", 17), ("x", 12)) for n in range(of)] + [("y", "a1"), ("z", "a40"), (None, "a2")]
    right = [(i, f"b{n % 19}") for i, of in (("", 11), (" ", 25), ("x", 9)) for n in range(of)] + [("y", "b2"), ("y", "b30"), ("z", "b1"), (None, "b3")]
    got = pairs_through(spark.createDataFrame(left, "id string, a string"), spark.createDataFrame(right, "id string, b string"), "id")
    want = {(a, b) for i, a in left for j, b in right if i is not None and i == j}
    assert rows(got) == sorted(want)


def test_pairs_of_a_large_id_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(links, "LARGE_ID_PAIRS", 1_000)
    left = spark.range(300).selectExpr("'' AS id", "concat('a', id) AS a")
    right = spark.range(400).selectExpr("'' AS id", "concat('b', id) AS b")
    union = pairs_through(left, right, "id")._jdf.queryExecution().optimizedPlan()
    above_blocks = union.children().head().toString().split("Repartition")[0]
    assert union.nodeName() == "Union" and above_blocks.count("Generate explode") == 2
    assert "Aggregate" not in above_blocks and "Join" not in above_blocks
