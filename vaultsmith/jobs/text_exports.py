"""Loads of exports whose values are all text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultsmith.jobs.common import DEFAULT_LOAD_TS
from vaultsmith.operators.audit import run_id
from vaultsmith.plans.vault import APPEND, merge_into
from vaultsmith.session import fresh_folder
from vaultsmith.sources import text_export
from vaultsmith.sources.store import TableStore

QUARANTINE = "malformed_values"


def load_text_export(raw: DataFrame, name: str, load_ts=DEFAULT_LOAD_TS, root: str | None = None) -> DataFrame:
    """Appends a text export of source ``name`` to its table and returns the table.

    Values that can't be converted are null there, and stand with their row's
    id in the table ``malformed_values`` beside it. Repeating a run with the
    same ``load_ts`` writes nothing.
    """
    store = TableStore(raw.sparkSession, root or fresh_folder(raw.sparkSession, "text-export"))
    bad = text_export.malformed_values(raw, name).selectExpr(f"'{name}' AS table_name", "*")
    merge_into(store, QUARANTINE, bad, f"{name.replace('_', '')}{run_id(load_ts)}", APPEND)
    merge_into(store, name, text_export.convert(raw, name), run_id(load_ts), APPEND)
    return store.read(name)
