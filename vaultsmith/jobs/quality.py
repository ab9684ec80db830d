"""Data quality of the sources over successive deliveries.

A table of counts remembers how often each id and each reference has been
delivered. A delivery adds its own counts to it, so repeated ids and orphan
references among all rows so far are found without reading old deliveries again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsmith.functions.text import trim_spaces
from vaultsmith.operators.checks import union_all
from vaultsmith.plans.reports import SOURCE_RELATIONS
from vaultsmith.plans.vault import ADD_COUNTS, APPEND, merge_into, table_of_rows
from vaultsmith.sources.catalog import source
from vaultsmith.sources.store import TableStore

VALUE_COUNTS = "source_value_counts"
TREND = "source_quality_trend"


def _value_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """How often each nonblank id and reference occurs, from one scan of each source."""
    parts = []
    for name, rows in sources.items():
        columns = {source(name).id_column} | {column for child, column, _ in SOURCE_RELATIONS if child == name}
        values = F.array(*(F.struct(F.lit(c).alias("column_name"), trim_spaces(c).alias("value")) for c in sorted(columns)))
        parts.append(rows.select(F.lit(name).alias("table_name"), F.inline(values)))
    return union_all(parts).where("value <> ''").groupBy("table_name", "column_name", "value").agg(F.count("*").alias("rows"))


def _failures(counts: DataFrame) -> DataFrame:
    """Repeated ids per source and orphan rows per relation; checks without a failure are left out."""
    spark = counts.sparkSession
    names = sorted({child for child, _, _ in SOURCE_RELATIONS} | {parent for _, _, parent in SOURCE_RELATIONS})
    own = table_of_rows(spark, [(n, source(n).id_column) for n in names], [("table_name", "string"), ("column_name", "string")])
    relations = table_of_rows(spark, SOURCE_RELATIONS, [("table_name", "string"), ("column_name", "string"), ("parent", "string")])
    check = ["table_name", "column_name"]
    ids = counts.join(own, check, "left_semi")
    repeated = ids.where("rows > 1").groupBy(*check).agg(F.count("*").alias("failures"))
    known = ids.select(F.col("table_name").alias("parent"), "value")
    orphans = counts.join(relations, check).join(known, ["parent", "value"], "left_anti").groupBy(*check).agg(F.sum("rows").alias("failures"))
    return repeated.withColumn("check_name", F.lit("unique")).unionByName(orphans.withColumn("check_name", F.lit("relationships")))


def record_delivery(store: TableStore, sources: dict[str, DataFrame], delivery: int) -> None:
    """Adds a delivery (raw tables by name) to the counts, and stores the checks' figures after it.

    Deliveries are numbered in their order. One that is already recorded changes
    nothing, so a stopped call can be repeated. Failures are reported, not raised.
    """
    run = f"delivery{delivery:09d}"
    merge_into(store, VALUE_COUNTS, _value_counts(sources), run, ADD_COUNTS, ["table_name", "column_name", "value"])
    checks = [(name, source(name).id_column, "unique") for name in sources] + [(child, column, "relationships") for child, column, parent in SOURCE_RELATIONS if child in sources and parent in sources]
    names = ["table_name", "column_name", "check_name"]
    listed = table_of_rows(store.spark, checks, [(n, "string") for n in names])
    found = listed.join(_failures(store.read(VALUE_COUNTS)), names, "left")
    figures = found.select(F.lit(delivery).alias("delivery"), *names, F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    merge_into(store, TREND, figures, run, APPEND)


def quality_trend(store: TableStore) -> DataFrame:
    """The stored figures of every delivery: delivery, table_name, column_name, check_name, failures."""
    return store.read(TREND)
