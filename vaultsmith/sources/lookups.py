"""Lookup tables of allowed values.

Satellites keep a row only when a status, stage or provider is listed. The
lists are small and bounded by definition, so the planner broadcasts them
without a hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lead statuses a lead satellite accepts.
LEAD_STATUSES = ("New", "Contacted", "Qualified", "Lost")
# Opportunity stages an opportunity satellite accepts.
OPPORTUNITY_STAGES = (
    "Prospecting",
    "Qualification",
    "Proposal",
    "Negotiation",
    "Closed Won",
    "Closed Lost",
)
# Task statuses a task satellite accepts.
TASK_STATUSES = ("Not Started", "In Progress", "Completed", "Deferred")

# name -> (column, default values). Benefit providers have no default list:
# the caller must supply the authorised providers.
LOOKUPS: dict[str, tuple[str, tuple[str, ...] | None]] = {
    "lead_statuses": ("status", LEAD_STATUSES),
    "opportunity_stages": ("stage", OPPORTUNITY_STAGES),
    "task_statuses": ("status", TASK_STATUSES),
    "authorized_providers": ("providername", None),
}


def lookup_table(
    spark: SparkSession, name: str, values: tuple[str, ...] | list[str] | None = None
) -> DataFrame:
    """A one-column lookup table, from ``values`` or the default list."""
    column, default = LOOKUPS[name]
    vals = default if values is None else tuple(values)
    if vals is None:
        raise ValueError(f"lookup {name!r} has no default values; pass them")
    # Built from literals on the JVM side: no Python worker is started and
    # the planner sees a one-row source, so the table is broadcast.
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(v).cast("string") for v in vals])).alias(column)
    )


def default_lookups(spark: SparkSession) -> dict[str, DataFrame]:
    """The lookup tables that have a default list."""
    return {n: lookup_table(spark, n) for n, (_, d) in LOOKUPS.items() if d is not None}
