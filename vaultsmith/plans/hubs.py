"""The sixteen hubs: one per business entity.

All hubs share one load; they differ in their source, key and which rows are
eligible. Accounts and contacts take their keys from rows that pass their
staging rules; every other hub takes every nonblank id of its source.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vaultsmith.operators.hubs import hub
from vaultsmith.plans.staging import passing_accounts, passing_contacts
from vaultsmith.sources.catalog import source


@dataclass(frozen=True)
class HubDef:
    name: str
    source: str
    eligible: Callable[[DataFrame], DataFrame] | None = None

    @property
    def key(self) -> str:
        return source(self.source).id_column

    @property
    def record_source(self) -> str:
        return source(self.source).record_source


HUBS: dict[str, HubDef] = {
    h.name: h
    for h in [
        HubDef("hub_accounts", "accounts", passing_accounts),
        HubDef("hub_benefitplans", "benefit_plans"),
        HubDef("hub_contacts", "contacts", passing_contacts),
        HubDef("hub_customers", "customers"),
        HubDef("hub_departments", "departments"),
        HubDef("hub_employees", "employees"),
        HubDef("hub_jobpositions", "job_positions"),
        HubDef("hub_leads", "leads"),
        HubDef("hub_opportunities", "opportunities"),
        HubDef("hub_productcategories", "product_categories"),
        HubDef("hub_products", "products"),
        HubDef("hub_purchaseorders", "purchase_orders"),
        HubDef("hub_stocklocations", "stock_locations"),
        HubDef("hub_suppliers", "suppliers"),
        HubDef("hub_tasks", "tasks"),
        HubDef("hub_users", "users"),
    ]
}


def hub_for_source(source_name: str) -> str | None:
    """The hub loaded from a source, if any."""
    for h in HUBS.values():
        if h.source == source_name:
            return h.name
    return None


def hub_batch(name: str, raw: DataFrame, load_ts: _dt.datetime | str) -> DataFrame:
    """The hub rows one load of ``raw`` yields, before any merge."""
    d = HUBS[name]
    rows = d.eligible(raw) if d.eligible else raw
    return hub(rows, d.key, d.record_source, load_ts)
