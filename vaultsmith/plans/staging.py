"""Staging loads: cleaned copies of the raw tables.

Accounts and contacts have full staging tables with business rules, renamed
columns and audit columns, merged on their id. Every other source is staged
by the generic rule: rows with a nonblank id, text trimmed, nothing renamed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.rules import looks_like_email, nonblank, null_or, one_of, positive
from vaultsmith.functions.text import full_name, trim_spaces
from vaultsmith.operators.audit import stamp
from vaultsmith.operators.dedup import one_per_key
from vaultsmith.operators.staging import stage, trim_text_columns
from vaultsmith.sources.catalog import source

# Account types that staging accepts, compared after trimming, case-sensitive.
ACCOUNT_TYPES = ("Corporate Customer", "Individual Customer")


def account_rule() -> Column:
    """A raw account row passes staging."""
    return (
        nonblank("accountid")
        & nonblank("phone")
        & one_of(trim_spaces("accounttype"), ACCOUNT_TYPES)
        & null_or("annualrevenue", positive("annualrevenue"))
    )


def passing_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(account_rule())


def stg_accounts(accounts: DataFrame, load_ts: _dt.datetime | str) -> DataFrame:
    """Valid accounts, one row per trimmed id, renamed, with audit columns."""
    projected = passing_accounts(accounts).select(
        trim_spaces("accountid").alias("accountid"),
        trim_spaces("accountname").alias("accountname"),
        trim_spaces("accounttype").alias("accounttype"),
        trim_spaces("industry").alias("industry"),
        F.col("annualrevenue"),
        trim_spaces("phone").alias("phonenumber"),
        trim_spaces("website").alias("website"),
        trim_spaces("billingaddress").alias("address"),
    )
    return stamp(one_per_key(projected, "accountid"), "ACCOUNTS", load_ts)


def stg_accounts_view(accounts: DataFrame) -> DataFrame:
    """Trimmed accounts with a nonblank id; nothing else is checked."""
    return stage(accounts, "accountid")


def contact_rule() -> Column:
    """A raw contact row passes staging (the email test reads the raw value)."""
    return (
        nonblank("contactid")
        & nonblank("accountid")
        & nonblank("email")
        & looks_like_email("email")
    )


def passing_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.where(contact_rule())


def stg_contacts(contacts: DataFrame, load_ts: _dt.datetime | str) -> DataFrame:
    """Valid contacts, one row per trimmed id, with audit columns.

    ``accountid`` is copied untrimmed: links that read it match it exactly.
    """
    projected = passing_contacts(contacts).select(
        trim_spaces("contactid").alias("contactid"),
        trim_spaces("firstname").alias("firstname"),
        trim_spaces("lastname").alias("lastname"),
        full_name("firstname", "lastname").alias("contactname"),
        trim_spaces("email").alias("email"),
        trim_spaces("phone").alias("phonenumber"),
        trim_spaces("mailingaddress").alias("address"),
        trim_spaces("title").alias("position"),
        F.col("accountid"),
    )
    return stamp(one_per_key(projected, "contactid"), "CONTACTS", load_ts)


def stg_contacts_view(contacts: DataFrame) -> DataFrame:
    """Trimmed contacts with a nonblank id and a plausible email, plus a full name."""
    kept = contacts.where(
        nonblank("contactid") & nonblank("email") & looks_like_email(trim_spaces("email"))
    )
    trimmed = trim_text_columns(kept.select(*contacts.columns))
    return trimmed.select(
        *contacts.columns, full_name("firstname", "lastname").alias("contact_name")
    )


def staged(raw: DataFrame, source_name: str) -> DataFrame:
    """The generic staging of a source: nonblank id, text trimmed."""
    return stage(raw, source(source_name).id_column)
