"""Audit columns and the run clock.

Every table a run writes carries the same ``load_date`` and every date rule
compares with the same ``as_of``: both are read once per run and passed in
as literals, so a rerun with the same values gives the same tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD_DATE = "load_date"
RECORD_SOURCE = "record_source"


def timestamp_text(ts: _dt.datetime | str) -> str:
    """A load time as ``YYYY-MM-DD HH:MM:SS`` text."""
    if isinstance(ts, _dt.datetime):
        return ts.strftime("%Y-%m-%d %H:%M:%S")
    return str(ts)


def date_text(d: _dt.date | str) -> str:
    if isinstance(d, _dt.datetime):
        return d.date().isoformat()
    if isinstance(d, _dt.date):
        return d.isoformat()
    return str(d)


def timestamp_literal(ts: _dt.datetime | str) -> Column:
    """A load time as a timestamp literal, read in the session time zone."""
    return F.lit(timestamp_text(ts)).cast("timestamp")


def run_id(ts: _dt.datetime | str) -> str:
    """A store run id from a load time, e.g. ``20260701T000000``."""
    text = timestamp_text(ts)
    parsed = _dt.datetime.fromisoformat(text)
    return parsed.strftime("%Y%m%dT%H%M%S")


def stamp(df: DataFrame, record_source: str, load_ts: _dt.datetime | str) -> DataFrame:
    """Adds ``load_date`` and ``record_source`` as the last two columns."""
    return df.select(
        *df.columns,
        timestamp_literal(load_ts).alias(LOAD_DATE),
        F.lit(record_source).alias(RECORD_SOURCE),
    )
