"""Check suites and reports on small hand-made tables with odd rows."""

from __future__ import annotations

from decimal import Decimal

from vaultsmith.operators.checks import Check, run_suite
from vaultsmith.plans.reports import link_orphan_hash_keys


def counts(df):
    return [(r.table_name, r.column_name, r.check_name, r.failures) for r in df.collect()]


def test_every_check_kind_counts_its_failures(spark):
    # Made-up rows: a null id, a repeated id, an unknown type, a null type,
    # a bad email, a non-positive amount and an orphan parent.
    t = spark.createDataFrame(
        [
            ("a", "Gold", "x@example.com", Decimal("5.00"), "P1", "2026-01-31"),
            ("a", "Gold", "y@example.com", Decimal("0.00"), "P1", "2026-02-01"),
            ("b", "Tin", "bad address", Decimal("-1.00"), "P9", "31/01/2026"),
            ("c", None, None, None, None, None),
            (None, "Gold", "z@example.com", Decimal("1.00"), "P2", "2026-03-01"),
            ("d", "Tin", "w@example.com", Decimal("2.00"), "P9", "2026-03-02"),
        ],
        "id string, kind string, email string, amount decimal(18,2), parent string, day string",
    )
    parents = spark.createDataFrame([("P1",), ("P2",)], "pid string")
    checks = [
        Check("t", "id", "not_null"),
        Check("t", "id", "unique"),
        Check("t", "kind", "accepted_values", values=("Gold", "Silver")),
        Check("t", "parent", "relationships", parent="p", parent_column="pid"),
        Check("t", "email", "pattern", pattern=r"(?s)\A[A-Za-z0-9+_.-]+@.+\z"),
        Check("t", "amount", "expression", expr="amount > 0"),
        Check("t", "amount", "greater_than", bound=0),
        Check("t", "day", "pattern", pattern=r"\A\d{4}-\d{2}-\d{2}\z"),
    ]
    got = counts(run_suite(checks, {"t": t, "p": parents}))
    assert got == [
        ("t", "id", "not_null", 1),
        ("t", "id", "unique", 1),
        ("t", "kind", "accepted_values", 1),
        ("t", "parent", "relationships", 2),
        ("t", "email", "pattern", 1),
        ("t", "amount", "expression", 2),
        ("t", "amount", "greater_than", 2),
        ("t", "day", "pattern", 1),
    ]


def test_relationship_compares_text_when_types_differ(spark):
    t = spark.createDataFrame([(Decimal("5.00"),), (None,)], "amount decimal(18,2)")
    p = spark.createDataFrame([("5.00",), ("A1",)], "id string")
    got = counts(run_suite([Check("t", "amount", "relationships", parent="p", parent_column="id")], {"t": t, "p": p}))
    assert got == [("t", "amount", "relationships", 0)]


def test_orphan_hash_keys_are_counted_per_role(spark):
    hub = spark.createDataFrame([("h1",), ("h2",)], "hash_key string")
    link = spark.createDataFrame(
        [("l1", "h1", "h2"), ("l2", "h1", "hX"), ("l3", "hY", "hX"), ("l4", "h2", None)],
        "link_hashkey string, a_hashkey string, b_hashkey string",
    )
    out = link_orphan_hash_keys(
        {"link": link}, {("link", "a_hashkey"): (hub, "hash_key"), ("link", "b_hashkey"): (hub, "hash_key")}
    )
    assert sorted((r.role_column, r.orphans) for r in out.collect()) == [
        ("a_hashkey", 1),
        ("b_hashkey", 3),
    ]


def test_single_checks_return_the_offending_rows(spark):
    from vaultsmith.operators.checks import (
        accepted_failures,
        expression_failures,
        greater_failures,
        not_null_failures,
        pattern_failures,
        relationship_failures,
        unique_failures,
    )

    # Made-up rows with one problem each.
    t = spark.createDataFrame(
        [("a", "Gold", 5, "x@y"), ("a", "Tin", 0, "nope"), (None, None, None, None)],
        "id string, kind string, n int, email string",
    )
    p = spark.createDataFrame([("b",)], "id string")
    assert not_null_failures(t, "id").count() == 1
    assert [tuple(r) for r in unique_failures(t, "id").collect()] == [("a", 2)]
    assert [r.kind for r in accepted_failures(t, "kind", ("Gold",)).collect()] == ["Tin"]
    assert relationship_failures(t, "id", p, "id").count() == 2
    assert pattern_failures(t, "email", r"\A.+@.+\z").count() == 1
    assert expression_failures(t, "n > 0").count() == 1
    assert greater_failures(t, "n", 0).count() == 1
