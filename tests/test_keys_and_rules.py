"""Hash keys, trimming and row rules on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from vaultsmith.functions import (
    hash_key,
    link_hash,
    looks_like_email,
    nonblank,
    surrogate_key,
    trim_spaces,
    valid_email,
)
from vaultsmith.functions.rules import declared_email
from vaultsmith.functions.text import full_name


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_hub_hash_of_one_key(spark):
    assert one(spark, hash_key(F.lit("A1"))) == "27f237e6b7f96587b6202ff3607ad88a"
    assert one(spark, hash_key(F.lit("C1"))) == "1a2ddc2db4693cfd16d534cde5572cc1"


def test_null_and_empty_hash_alike(spark):
    empty = "d41d8cd98f00b204e9800998ecf8427e"
    assert one(spark, hash_key(F.lit(None).cast("string"))) == empty
    assert one(spark, hash_key(F.lit(""))) == empty


def test_multi_column_hash_uses_pipe(spark):
    assert one(spark, hash_key(F.lit("C1"), F.lit("A1"))) == "76c5fd53d739e0d93823d723f39f237c"
    assert (
        one(spark, hash_key(F.lit("C1"), F.lit(None).cast("string")))
        == "c8b0909cf4621d4e707d66e1ff119c25"
    )


def test_link_hash_concatenates_without_separator(spark):
    key = link_hash(hash_key(F.lit("C1")), hash_key(F.lit("A1")))
    assert one(spark, key) == "6d5aea17ad95609753fed5645a72a965"


def test_surrogate_key(spark):
    assert one(spark, surrogate_key(F.lit("C1"), F.lit("A1"))) == "78e3799fd36f31472beaf98e37267bf2"
    assert (
        one(spark, surrogate_key(F.lit(None).cast("string")))
        == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    )


def test_trim_strips_spaces_only(spark):
    rows = spark.createDataFrame(
        [(" a ",), ("\ta\t",), (" a",), ("  ",), (None,)], "s string"
    ).select(trim_spaces("s").alias("t"), nonblank("s").alias("ok")).collect()
    assert [(r.t, r.ok) for r in rows] == [
        ("a", True),
        ("\ta\t", True),
        ("a", True),
        ("", False),
        (None, False),
    ]


def test_full_name_is_null_when_a_part_is_null(spark):
    rows = spark.createDataFrame(
        [(" Ann ", " Lee "), ("Ann", None), ("", "Lee")], "f string, l string"
    ).select(full_name("f", "l").alias("n")).collect()
    assert [r.n for r in rows] == ["Ann Lee", None, " Lee"]


def test_email_rules(spark):
    # Made-up addresses covering each rule's edge.
    cases = {
        "a.b@example.com": (True, True, True),
        "a+tag@example.com": (True, False, True),
        "nobody": (False, False, False),
        "a@b": (False, False, True),
        "a@@example.com": (True, False, True),
        "é@example.com": (True, False, False),
        "a@example.c": (True, False, True),
        "a@example.com\n": (True, False, True),
    }
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    got = {
        r.e: (r.loose, r.strict, r.declared)
        for r in df.select(
            "e",
            looks_like_email("e").alias("loose"),
            valid_email("e").alias("strict"),
            declared_email("e").alias("declared"),
        ).collect()
    }
    assert got == cases
