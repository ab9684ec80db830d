"""Hand-worked account and contact rows through staging, hubs, links and satellites."""

from __future__ import annotations

from decimal import Decimal

import pytest

from vaultsmith.plans.hubs import hub_batch
from vaultsmith.plans.reports import rejected_rows
from vaultsmith.plans.satellites import satellite_batch
from vaultsmith.plans.staging import stg_accounts, stg_accounts_view, stg_contacts
from vaultsmith.sources.catalog import conform

TS = "2026-07-01 00:00:00"
AS_OF = "2026-07-01"

ACCOUNT_COLUMNS = (
    "accountid string, accountname string, accounttype string, industry string, "
    "annualrevenue decimal(18,2), phone string, website string, billingaddress string, "
    "shippingaddress string, ownerid string"
)
CONTACT_COLUMNS = (
    "contactid string, accountid string, firstname string, lastname string, title string, "
    "email string, phone string, mailingaddress string, ownerid string"
)


@pytest.fixture
def accounts(spark):
    def row(i, t, rev, phone):
        return (i, "Name", t, "Tech", None if rev is None else Decimal(rev), phone, "w", "b", "s", "U1")

    data = [
        row("A1", "Corporate Customer", 100, "555"),
        row(" A2 ", " Individual Customer ", None, "555"),
        row("A3", "Partner", 100, "555"),
        row("A4", "Corporate Customer", 0, "555"),
        row("A5", "Corporate Customer", 100, " "),
        row(" ", "Corporate Customer", 100, "555"),
        row(None, "Corporate Customer", 100, "555"),
    ]
    return conform(spark.createDataFrame(data, ACCOUNT_COLUMNS), "accounts")


@pytest.fixture
def contacts(spark):
    def row(c, a, last, email):
        return (c, a, "Ann", last, "Buyer", email, "555", "Street", "U1")

    # Made-up contacts, one per rule the loads apply.
    data = [
        row("C1", "A1", "Lee", "a@example.com"),
        row(" C2 ", "A1", "Lee", "b@example.com"),
        row("C3", " A1 ", "Lee", "c@example.com"),
        row("C4", "A3", "Lee", "d@example.com"),
        row("C5", None, "Lee", "e@example.com"),
        row("C6", "A1", "Lee", "f+g@example.com"),
        row("C7", "A2", None, "h@example.com"),
        row("C8", "A1", "Lee", "nobody"),
    ]
    return conform(spark.createDataFrame(data, CONTACT_COLUMNS), "contacts")


def ids(df, col):
    return sorted(r[col] for r in df.select(col).collect())


def test_account_rules(accounts):
    assert ids(stg_accounts_view(accounts), "accountid") == ["A1", "A2", "A3", "A4", "A5"]
    assert ids(stg_accounts(accounts, TS), "accountid") == ["A1", "A2"]
    assert ids(hub_batch("hub_accounts", accounts, TS), "business_key") == ["A1", "A2"]
    sat = satellite_batch("sat_accounts_details", accounts, {}, {}, TS, AS_OF)
    assert ids(sat, "accountid") == ["A1"]


def test_rejected_rows_explain_every_drop(accounts, contacts):
    got = sorted(
        (r.table_name, r.source_id or "", tuple(r.reasons))
        for r in rejected_rows(accounts, contacts).collect()
    )
    assert got == [
        ("accounts", "", ("id_blank",)),
        ("accounts", " ", ("id_blank",)),
        ("accounts", "A3", ("type_not_allowed",)),
        ("accounts", "A4", ("revenue_not_positive",)),
        ("accounts", "A5", ("phone_blank",)),
        ("contacts", "C5", ("account_blank",)),
        ("contacts", "C8", ("email_malformed",)),
    ]
