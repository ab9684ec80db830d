"""Hash keys of the vault.

Three hashing schemes are in use and they are kept apart on purpose, because
stored keys must stay stable from one load to the next:

* ``hash_key``: the hub key. Each part is cast to text with null read as
  ``''`` and the parts are joined with a pipe. A single part is hashed as is,
  so a hub key is the MD5 of the business key's UTF-8 bytes.
* ``link_hash``: the key of a pair link. The role hash keys are concatenated
  in order with no separator.
* ``surrogate_key``: the key of a row link. The natural ids are joined with a
  hyphen, a null part written as a fixed marker.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultsmith.functions.text import as_column

# Separator between the parts of a multi-column hub hash key.
HASH_SEPARATOR = "|"
# Separator between the parts of a row-link surrogate key.
SURROGATE_SEPARATOR = "-"
# Text that stands for a null part of a surrogate key (the common
# surrogate-key convention of SQL transformation projects).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def text_or(c: Column | str, default: str) -> Column:
    """Casts a column to text and replaces null with ``default``."""
    return F.coalesce(as_column(c).cast("string"), F.lit(default))


def hash_key(*cols: Column | str) -> Column:
    """MD5 hub key of one or more columns, as 32 lowercase hex characters.

    Null and ``''`` hash alike, and the separator is not escaped, so
    ``('a|b', 'c')`` and ``('a', 'b|c')`` collide. Both traits are part of the
    key's definition and are kept so that stored keys stay comparable.
    """
    if not cols:
        raise ValueError("hash_key needs at least one column")
    parts = [text_or(c, "") for c in cols]
    if len(parts) == 1:
        return F.md5(parts[0])
    return F.md5(F.concat_ws(HASH_SEPARATOR, *parts))


def link_hash(*hash_keys: Column | str) -> Column:
    """MD5 of hub hash keys concatenated in order, with no separator.

    Hash keys are never null, so ``concat`` needs no null handling.
    """
    if not hash_keys:
        raise ValueError("link_hash needs at least one key")
    return F.md5(F.concat(*[as_column(k) for k in hash_keys]))


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of natural ids joined with a hyphen, null written as a marker.

    For one non-null column this equals :func:`hash_key` of that column.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [text_or(c, SURROGATE_NULL) for c in cols]
    return F.md5(F.concat_ws(SURROGATE_SEPARATOR, *parts))
