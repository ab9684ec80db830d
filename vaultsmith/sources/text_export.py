"""Exports whose values are all text: tolerant conversion with a quarantine.

One value that can't be converted becomes null and is reported; the row and
the load go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.text import trim_spaces
from vaultsmith.sources.catalog import source

MALFORMED = "malformed"

#: What a value of each type must look like. Casts alone would also take exponents, times and other forms.
FORMS = {"date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "bigint": r"^-?[0-9]+$", "decimal": r"^-?[0-9]+(\.[0-9]{1,2})?$"}


def text_or_null(column: str) -> Column:
    """Text without outer spaces; blank text is null."""
    return F.nullif(trim_spaces(column), F.lit(""))


def _converted(column: str, type_name: str) -> Column:
    form = FORMS.get(type_name.split("(")[0])
    if form is None:
        return text_or_null(column)
    return F.when(text_or_null(column).rlike(form), text_or_null(column).try_cast(type_name))


def convert(raw: DataFrame, name: str) -> DataFrame:
    """A text export with its declared types, and the names of each row's ``malformed`` columns.

    Every source row gives one row. Dates are yyyy-mm-dd and exist in the
    calendar; decimals have a point and at most two places.
    """
    columns = source(name).columns
    bad = [F.when(text_or_null(c).isNotNull() & _converted(c, t).isNull(), F.lit(c)) for c, t in columns if t != "string"]
    return raw.select(*(_converted(c, t).alias(c) for c, t in columns), F.array_compact(F.array(*bad).cast("array<string>")).alias(MALFORMED))


def malformed_values(raw: DataFrame, name: str) -> DataFrame:
    """Each value that ``convert`` can't take: its row's id, its column and the original text."""
    columns = source(name).columns
    bad = [F.when(text_or_null(c).isNotNull() & _converted(c, t).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, t in columns if t != "string"]
    return raw.select(text_or_null(columns[0][0]).alias("row_id"), F.inline(F.array_compact(F.array(*bad))))
