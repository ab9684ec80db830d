"""Column expressions: hash keys, text cleaning and row rules."""

from vaultsmith.functions.keys import hash_key, link_hash, surrogate_key, text_or
from vaultsmith.functions.rules import (
    at_most,
    declared_email,
    looks_like_email,
    non_negative,
    nonblank,
    not_future,
    not_past,
    null_or,
    one_of,
    positive,
    present,
    valid_email,
    valid_period,
)
from vaultsmith.functions.text import full_name, trim_spaces

__all__ = [
    "at_most",
    "declared_email",
    "full_name",
    "hash_key",
    "link_hash",
    "looks_like_email",
    "non_negative",
    "nonblank",
    "not_future",
    "not_past",
    "null_or",
    "one_of",
    "positive",
    "present",
    "surrogate_key",
    "text_or",
    "trim_spaces",
    "valid_email",
    "valid_period",
]
