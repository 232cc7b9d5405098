"""DataFrame helpers for unions, deduplication, joins and date filters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep one row per key, chosen deterministically regardless of input order.

    Rows are ranked by `order_by` and then by the non-key columns from left to right, nulls last.
    Nulls in key columns compare equal. Spark drops duplicates within each input partition before
    the shuffle, so even a heavily skewed key shuffles only one row per partition.
    """
    tiebreakers = [
        F.asc_nulls_last(column) for column in df.columns if column not in key
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*order_by, *tiebreakers)
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    only_if: str = "true",
) -> DataFrame:
    """Perform a left, inner, semi or anti join on `key` using null-safe equality.

    `only_if` is an additional SQL join condition on columns that exist on only one side.
    """
    aliases = {column: f"_other_{column}" for column in key}
    conditions = [f"{column} <=> {alias}" for column, alias in aliases.items()]
    join_condition = F.expr(" AND ".join([*conditions, f"({only_if})"]))
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def collect_distinct_days(df: DataFrame, date_column: str | Column) -> list[date]:
    """Collect the sorted, distinct non-null dates. The date range bounds the result size."""
    return sorted(
        value for (value,) in df.select(date_column).distinct().collect() if value
    )


def build_day_filter(date_column: str, days: Sequence[date]) -> Column:
    """Build a filter on date literals, allowing partition pruning and predicate pushdown."""
    date_literals = ", ".join(f"DATE '{value}'" for value in days)
    return F.expr(f"{date_column} IN ({date_literals})" if days else "false")
