"""The whole vault load: order, restart safety and second runs."""

from __future__ import annotations

from helpers import data_dir
from vaultsmith.jobs.common import CORE_SOURCES, read_many
from vaultsmith.plans.vault import VaultLoad, plan_targets, row_counts
from vaultsmith.session import fresh_folder
from vaultsmith.sources.lookups import default_lookups
from vaultsmith.sources.store import TableStore

TS1 = "2026-07-01 00:00:00"
TS2 = "2026-07-02 00:00:00"
AS_OF = "2026-07-01"


def test_targets_need_their_lookups(spark):
    steps = plan_targets(CORE_SOURCES, [])
    assert "sat_tasks_details" not in steps[2]


def _load(spark, store, sources, ts, **kw):
    job = VaultLoad(store, sources, ts, AS_OF, default_lookups(spark), **kw)
    job.run()
    return job


def _counts(store, job):
    return {r.table_name: r.rows for r in row_counts(store, job.targets()).collect()}


def test_stopped_load_finishes_with_the_same_tables(spark):
    sources = read_many(spark, data_dir("sf0.001"), CORE_SOURCES)
    whole = TableStore(spark, fresh_folder(spark, "vault-whole"))
    expected = _counts(whole, _load(spark, whole, sources, TS1))

    store = TableStore(spark, fresh_folder(spark, "vault-stopped"))
    seen = []

    def stop(target):
        seen.append(target)
        if len(seen) == 11:
            raise KeyboardInterrupt

    try:
        _load(spark, store, sources, TS1, on_written=stop, parallelism=1)
    except KeyboardInterrupt:
        pass
    again = VaultLoad(store, sources, TS1, AS_OF, default_lookups(spark))
    written = again.run()
    assert len(written) == 27 - 11
    assert _counts(store, again) == expected
    assert again.run() == []


def test_loaded_hub_keys_are_unique(spark):
    sources = read_many(spark, data_dir("odd"), CORE_SOURCES)
    store = TableStore(spark, fresh_folder(spark, "vault-odd"))
    job = _load(spark, store, sources, TS1)
    for t in job.targets():
        if t.startswith("hub_"):
            df = store.read(t)
            assert df.count() == df.select("hash_key").distinct().count() == df.select(
                "business_key"
            ).distinct().count()
