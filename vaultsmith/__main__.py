"""Command line: load the vault, run its checks, or print a report.

    spark-submit -m vaultsmith load  RAW_DIR STORE_DIR --load-ts "2026-07-01 00:00:00" --as-of 2026-07-01
    spark-submit -m vaultsmith check RAW_DIR STORE_DIR --load-ts ... --as-of ...
    python -m vaultsmith report rejected_source_rows RAW_DIR

``RAW_DIR`` holds one ``<table>.parquet`` per raw source; ``STORE_DIR`` is
the vault's folder on shared storage. ``load`` is safe to repeat: a run that
stopped is finished, a finished run changes nothing. The session is the
cluster's (``spark-submit`` settings win); the recommended settings are added
only where unset.
"""

from __future__ import annotations

import argparse
import sys

from vaultsmith.jobs import reports
from vaultsmith.jobs.checks import row_links_with_ids
from vaultsmith.jobs.common import DEFAULT_AS_OF, DEFAULT_LOAD_TS
from vaultsmith.plans import checks as suites
from vaultsmith.plans.vault import VaultLoad, all_targets, needed_tables, row_counts
from vaultsmith.session import build_session
from vaultsmith.sources.catalog import SOURCES, read_sources, source_path
from vaultsmith.sources.lookups import default_lookups, lookup_table
from vaultsmith.sources.store import TableStore

REPORTS = {
    "rejected_source_rows": reports.rejected_source_rows,
    "source_duplicate_keys": reports.source_duplicate_keys,
    "source_orphan_references": reports.source_orphan_references,
    "email_rule_report": reports.email_rule_report,
    "account_contact_roster": reports.account_contact_roster,
}


def _available_sources(spark, raw_dir: str) -> list[str]:
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    have = []
    for name in SOURCES:
        path = jvm.org.apache.hadoop.fs.Path(source_path(raw_dir, name))
        if path.getFileSystem(conf).exists(path):
            have.append(name)
    return have


def _load(spark, args) -> VaultLoad:
    sources = read_sources(spark, args.raw_dir, _available_sources(spark, args.raw_dir))
    lookups = default_lookups(spark)
    if args.providers:
        lookups["authorized_providers"] = lookup_table(spark, "authorized_providers", args.providers)
    return VaultLoad(
        TableStore(spark, args.store_dir), sources, args.load_ts, args.as_of,
        lookups, parallelism=args.parallelism,
    )


def _report_skipped(job: VaultLoad) -> None:
    """Names the targets that cannot be loaded or checked, and what they lack."""
    have = {*job.sources, *job.lookups}
    for target in all_targets():
        if lacks := needed_tables(target) - have:
            print(f"skipped {target}: no {', '.join(sorted(lacks))}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vaultsmith")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "check"):
        p = sub.add_parser(name)
        p.add_argument("raw_dir")
        p.add_argument("store_dir")
        p.add_argument("--load-ts", default=DEFAULT_LOAD_TS)
        p.add_argument("--as-of", default=DEFAULT_AS_OF)
        p.add_argument("--parallelism", type=int, default=8)
        p.add_argument("--providers", nargs="*", help="authorised providers of benefit plans")
    r = sub.add_parser("report")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("raw_dir")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        REPORTS[args.name](spark, args.raw_dir).show(100, truncate=False)
        return 0
    job = _load(spark, args)
    _report_skipped(job)
    if args.command == "load":
        written = job.run()
        print(f"wrote {len(written)} of {len(job.targets())} targets")
        row_counts(job.store, job.targets()).show(100, truncate=False)
        return 0
    tables = {t: job.store.read(t) for t in job.targets() if job.store.exists(t)}
    for suite in (suites.checks_staging, suites.checks_hubs, suites.checks_satellites):
        suite(tables).show(200, truncate=False)
    suites.checks_links({**tables, **row_links_with_ids(job, tables)}).show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
