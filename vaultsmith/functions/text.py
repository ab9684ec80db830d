"""Text helpers shared by every load.

Spark's ``trim`` strips U+0020 spaces only; tabs, newlines and no-break
spaces stay. That is exactly the cleaning rule of the vault: an id led by a
tab is a different key from the bare id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    """Turns a column name into a ``Column``; a ``Column`` is returned as is."""
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strips leading and trailing U+0020 spaces."""
    return F.trim(as_column(c))


def full_name(first: Column | str, last: Column | str) -> Column:
    """Trimmed first name, one space, trimmed last name; null if either is null.

    This is ``concat``, not ``concat_ws``: Spark's ``concat_ws`` skips nulls,
    which would turn a missing last name into a name of one word.
    """
    return F.concat(trim_spaces(first), F.lit(" "), trim_spaces(last))
