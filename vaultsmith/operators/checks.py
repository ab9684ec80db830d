"""Data checks on loaded tables.

A check returns the offending rows, or counts them; it passes when there
are none. Nulls pass every check except ``not_null``. Suites report one row
per check and never raise, because some declared checks are stricter than
the load they watch.

For speed, all row-level checks of one table (not null, pattern,
expression, greater than, and the distinct count of values outside an
accepted list) are computed in a single aggregate pass over that table;
unique and relationship checks each need their own aggregate or anti join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# -- single checks, returning offending rows --------------------------------
def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is null."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-null value, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def relationship_failures(
    df: DataFrame, column: str, parent: DataFrame, field_name: str
) -> DataFrame:
    """Rows with a non-null value the parent column lacks.

    When the two columns have different types both sides are compared as
    text, so a numeric column checked against a text key fails instead of
    raising a cast error.
    """
    child_type = dict(df.dtypes)[column]
    parent_type = dict(parent.dtypes)[field_name]
    child_val = F.col(column)
    parent_val = F.col(field_name)
    if child_type != parent_type:
        child_val = child_val.cast("string")
        parent_val = parent_val.cast("string")
    keys = parent.select(parent_val.alias("__parent_value")).where(
        F.col("__parent_value").isNotNull()
    )
    return df.where(F.col(column).isNotNull()).join(
        keys, child_val == keys["__parent_value"], "left_anti"
    )


def accepted_failures(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Each non-null value outside the list, with its count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def pattern_failures(df: DataFrame, column: str, regex: str) -> DataFrame:
    """Rows whose non-null value, as text, does not match the pattern."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.cast("string").rlike(regex))


def expression_failures(df: DataFrame, expr: str) -> DataFrame:
    """Rows where the SQL expression is false; null passes."""
    return df.where(~F.expr(expr))


def greater_failures(df: DataFrame, column: str, bound) -> DataFrame:
    """Rows where the column is at or below the bound; null passes."""
    return df.where(F.col(column) <= F.lit(bound))


# -- suites -----------------------------------------------------------------
@dataclass(frozen=True)
class Check:
    """One declared check on one column of one table."""

    table: str
    column: str
    kind: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    expr: str | None = None
    pattern: str | None = None
    bound: object = None
    name: str | None = field(default=None)
    # The table the check reads, when it is not ``table`` itself.
    frame: str | None = None

    @property
    def check_name(self) -> str:
        return self.name or self.kind

    @property
    def reads(self) -> str:
        return self.frame or self.table


ROW_LEVEL = ("not_null", "pattern", "expression", "greater_than", "accepted_values")


def _row_level_count(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        cond = c.isNull()
    elif check.kind == "pattern":
        cond = c.isNotNull() & ~c.cast("string").rlike(check.pattern)
    elif check.kind == "expression":
        cond = ~F.expr(check.expr)
    elif check.kind == "greater_than":
        cond = c <= F.lit(check.bound)
    elif check.kind == "accepted_values":
        # Distinct non-null values outside the list.
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(check.values)), c))
    else:
        raise ValueError(check.kind)
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _result_row(check: Check, failures: Column, position: int) -> list[Column]:
    return [
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.check_name).alias("check_name"),
        failures.cast("bigint").alias("failures"),
        F.lit(position).alias(_POSITION),
    ]


_POSITION = "__position"


def _set_level(check: Check, tables: dict[str, DataFrame], position: int) -> DataFrame:
    df = tables[check.reads]
    if check.kind == "unique":
        bad = unique_failures(df, check.column)
    elif check.kind == "relationships":
        # A value is counted before it meets the parent, so a hot one is a single row there.
        values = df.groupBy(check.column).agg(F.count("*").alias("rows"))
        bad = relationship_failures(values, check.column, tables[check.parent], check.parent_column)
        return bad.agg(*_result_row(check, F.coalesce(F.sum("rows"), F.lit(0)), position))
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    return bad.agg(*_result_row(check, F.count(F.lit(1)), position))


def run_suite(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Failure counts of every check, one row per check, in declared order.

    The result has one row per check, so it is gathered into one partition
    and sorted there to restore the declared order; every aggregate upstream
    still runs in parallel.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for position, chk in enumerate(checks):
        if chk.kind in ROW_LEVEL:
            by_table.setdefault(chk.reads, []).append((position, chk))
        else:
            parts.append(_set_level(chk, tables, position))
    for table, chks in by_table.items():
        counts = tables[table].agg(
            *[_row_level_count(c).alias(f"c{p}") for p, c in chks]
        )
        rows = [F.struct(*_result_row(c, F.col(f"c{p}"), p)) for p, c in chks]
        parts.append(counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    result = union_all(parts)
    return result.coalesce(1).sortWithinPartitions(_POSITION).drop(_POSITION)


def union_all(parts: list[DataFrame]) -> DataFrame:
    """The union of many DataFrames with the same columns, by name.

    Unions are paired off level by level: a chain of single unions would
    re-analyse the growing plan at every step, which is quadratic in the
    number of parts; the optimizer flattens the nested unions either way.
    """
    if not parts:
        raise ValueError("nothing to union")
    while len(parts) > 1:
        paired = [a.unionByName(b) for a, b in zip(parts[0::2], parts[1::2])]
        if len(parts) % 2:
            paired.append(parts[-1])
        parts = paired
    return parts[0]
