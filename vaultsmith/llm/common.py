"""Reading the corpus tables, whole or in slices."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows of a batch that a Python step holds expanded at once.
ROWS_AT_ONCE = 1000

#: Bytes that such a batch holds at most, unless a single row is larger.
BYTES_AT_ONCE = 8 << 20

#: Spark's own limit for the batches that it sends to Python steps.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_bytes(column: str = "text"):
    """The UTF-8 bytes of a text column; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def in_fold(modulus: int, remainder: int, column: str = "doc_id"):
    """True for rows whose crc32 of the id's decimal text leaves ``remainder``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus == remainder


def slices(batches, rows: int = ROWS_AT_ONCE):
    """Arrow batches cut until none is over ``rows`` rows or, having several rows, ``BYTES_AT_ONCE``."""
    for batch in batches:
        if batch.num_rows > rows or (batch.num_rows > 1 and batch.nbytes > BYTES_AT_ONCE):
            half = batch.num_rows // 2
            yield from slices([batch.slice(0, half), batch.slice(half)], rows)
        else:
            yield batch


_kept: dict[object, object] = {}


def kept(key: object, make):
    """``make()``, which a Python worker keeps for its later tasks until one asks for something else.

    Workers outlive their tasks, so what each step of a long job remembers would add up.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


@contextmanager
def small_batches(spark: SparkSession):
    """Jobs that start inside send rows to Python in batches of bounded size, however long the rows are."""
    before = spark.conf.get(_BATCH_BYTES, None)
    spark.conf.set(_BATCH_BYTES, str(BYTES_AT_ONCE))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_BYTES)
        else:
            spark.conf.set(_BATCH_BYTES, before)


def tokenizer_path(name: str) -> str:
    """A tokenizer file given by its path, or by its name in $TOKENIZER_DIR."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def binary_array(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())
