"""Physical plans stay on built-in operators and push work to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from helpers import data_dir
from vaultsmith.jobs import hubs
from vaultsmith.jobs.common import DEFAULT_LOAD_TS, read
from vaultsmith.plans.hubs import hub_batch


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_id_filters_reach_the_parquet_scan(spark):
    customers = read(spark, data_dir("sf0.001"), "customers")
    text = plan_text(hub_batch("hub_customers", customers, DEFAULT_LOAD_TS))
    assert "PushedFilters: [IsNotNull(customerid)]" in text
    assert "ReadSchema: struct<customerid:string>" in text
    assert "HashAggregate" in text
