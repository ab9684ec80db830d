"""Quality figures over successive deliveries."""

from __future__ import annotations

from vaultsmith.jobs.quality import quality_trend, record_delivery
from vaultsmith.session import fresh_folder
from vaultsmith.sources.store import TableStore
from vaultsmith.streaming.loads import declared_schema


def test_figures_cover_all_rows_so_far(spark):
    store = TableStore(spark, fresh_folder(spark, "quality"))

    def deliver(number, accounts, contacts):
        rows = {"accounts": [{"accountid": a} for a in accounts], "contacts": [{"contactid": c, "accountid": a} for c, a in contacts], "users": []}
        record_delivery(store, {name: spark.createDataFrame(found, declared_schema(name)) for name, found in rows.items()}, number)

    deliver(1, ["A1", " "], [("C1", "A1"), ("C2", "A2 "), ("C2 ", "A2"), (None, "A3"), ("C3", None), ("c1", " ")])
    deliver(2, ["A2", " A1"], [("C1", "a1"), (None, None)])
    deliver(3, [], [])
    before = sorted(map(tuple, quality_trend(store).collect()))
    deliver(3, ["A1"] * 5, [])  # recorded already
    assert sorted(map(tuple, quality_trend(store).collect())) == before
    found = {(d, t, c, k): n for d, t, c, k, n in before}
    assert len(found) == len(before) == 3 * 6
    repeated = [[found[d, t, c, "unique"] for d in (1, 2, 3)] for t, c in (("accounts", "accountid"), ("contacts", "contactid"), ("users", "userid"))]
    assert repeated == [[0, 1, 1], [1, 2, 2], [0, 0, 0]]
    assert [found[d, "contacts", "accountid", "relationships"] for d in (1, 2, 3)] == [3, 2, 2]
