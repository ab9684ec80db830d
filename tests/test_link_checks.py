"""All declared link checks run, whether or not a link's source was delivered."""

from __future__ import annotations

from helpers import data_dir
from vaultsmith.jobs.checks import checks_every_link, checks_links


def test_every_link_is_checked(spark):
    base = data_dir("sf0.001")
    every = {tuple(r)[:3]: r["failures"] for r in checks_every_link(spark, base).collect()}
    assert len(every) == 46 and len({table for table, _, _ in every}) == 8
    assert all(n == 0 for (_, _, check), n in every.items() if check != "unique")
    for row in checks_links(spark, base).collect():
        assert every[tuple(row)[:3]] == row["failures"]
