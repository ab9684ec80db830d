"""Row predicates of the cleaning and loading rules.

A row is dropped when its predicate is false or null, so every helper here
returns a boolean ``Column`` meant for ``where``. Each is a built-in
expression: filters on plain columns (``IsNotNull``, comparisons) reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultsmith.functions.text import as_column, trim_spaces

# Strict email: letters, digits, '_', '.', '-', then '@', the same again, a
# '.', and two or more ASCII letters, matched against the whole value.
STRICT_EMAIL_PATTERN = r"\A[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\.[A-Za-z]{2,}\z"
# Declared email check: letters, digits, '+', '_', '.', '-', then '@', then at
# least one character of any kind (newlines included).
DECLARED_EMAIL_PATTERN = r"(?s)\A[A-Za-z0-9+_.-]+@.+\z"
# ISO calendar date as text: four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"


def present(c: Column | str) -> Column:
    """Not null; a blank string passes."""
    return as_column(c).isNotNull()


def nonblank(c: Column | str) -> Column:
    """Not null and not empty after trimming spaces.

    The explicit null test is kept because it reaches the Parquet reader,
    while the test on ``trim`` does not.
    """
    col = as_column(c)
    return col.isNotNull() & (trim_spaces(col) != F.lit(""))


def one_of(c: Column | str, values: Iterable[str]) -> Column:
    """Case-sensitive membership in a literal list."""
    return as_column(c).isin(list(values))


def positive(c: Column | str) -> Column:
    """Strictly above zero; null fails."""
    return as_column(c) > F.lit(0)


def non_negative(c: Column | str) -> Column:
    """Zero or above; null fails."""
    return as_column(c) >= F.lit(0)


def at_most(a: Column | str, b: Column | str) -> Column:
    """``a <= b``; null fails."""
    return as_column(a) <= as_column(b)


def valid_period(start: Column | str, end: Column | str) -> Column:
    """Strict date order: same-day and open-ended periods fail."""
    return as_column(start) < as_column(end)


def _date_literal(as_of: _dt.date | str) -> Column:
    return F.lit(str(as_of)).cast("date")


def not_future(c: Column | str, as_of: _dt.date | str) -> Column:
    """On or before ``as_of``; null fails."""
    return as_column(c) <= _date_literal(as_of)


def not_past(c: Column | str, as_of: _dt.date | str) -> Column:
    """On or after ``as_of``; null fails."""
    return as_column(c) >= _date_literal(as_of)


def null_or(c: Column | str, predicate: Column) -> Column:
    """Applies a rule only when a value is there."""
    return as_column(c).isNull() | predicate


def looks_like_email(c: Column | str) -> Column:
    """Loose test: an '@' with a '.' somewhere after it."""
    return as_column(c).like("%@%.%")


def valid_email(c: Column | str) -> Column:
    """Strict whole-value test; rejects '+', spaces and non-ASCII letters."""
    return as_column(c).rlike(STRICT_EMAIL_PATTERN)


def declared_email(c: Column | str) -> Column:
    """The email pattern the data checks declare; looser than :func:`valid_email`."""
    return as_column(c).rlike(DECLARED_EMAIL_PATTERN)
