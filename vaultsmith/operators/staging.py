"""Staging: trim the raw rows and drop those without a usable id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.rules import nonblank
from vaultsmith.functions.text import trim_spaces


def trim_text_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trims every string column except those in ``keep``; others pass as is."""
    types = dict(df.dtypes)
    return df.select(
        *[
            trim_spaces(c).alias(c) if types[c] == "string" and c not in keep else F.col(c)
            for c in df.columns
        ]
    )


def stage(raw: DataFrame, id_column: str) -> DataFrame:
    """Rows whose id is nonblank, with every text column trimmed.

    Column names, order and types are kept; repeated rows and ids all stay.
    """
    return trim_text_columns(raw.where(nonblank(id_column)))
