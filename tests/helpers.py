"""Helpers shared by the tests: test data folders and DuckDB reference runs."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from vaultsmith.sources.catalog import SOURCES


def data_dir(scale: str = "sf0.01") -> str:
    """A folder of test tables; the parent folder comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    """Rows of a DuckDB statement over the raw tables of ``base_dir``."""
    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _hashable(v):
    if isinstance(v, (list, tuple)):
        return tuple(_hashable(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [_hashable(tuple(r)) for r in df.collect()]


def assert_same_rows(df, base_dir: str, sql: str) -> int:
    """The DataFrame holds the same multiset of rows as the statement."""
    got = Counter(spark_rows(df))
    want = Counter(_hashable(r) for r in duck_rows(base_dir, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
