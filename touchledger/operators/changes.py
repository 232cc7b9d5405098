"""Change data capture: derive inserts, updates and deletes from new data.

A change record holds the new row (the old row for a delete), `change_type` and the `previous` row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.operators.skew import BROADCAST_KEYS
from touchledger.relational import union_by_name

# Absolute tolerance for floating-point differences caused by summation order.
FLOAT_TOLERANCE = 1e-9


def compute_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changes from `old` to `new`. Both must be unique by key; matching is null-safe."""

    def to_keyed_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.struct(*key).alias("key"), F.struct(*new.columns).alias(name)
        )

    def build_equality_sql(column: str, dtype: str) -> str:
        before = f"previous.{column}"
        after = f"next.{column}"
        is_close = (
            f"abs({before} - {after}) <= {FLOAT_TOLERANCE}"
            if dtype == "double"
            else "NULL"
        )
        return f"coalesce({is_close}, {before} <=> {after})"

    is_unchanged = " AND ".join(
        build_equality_sql(column, dtype) for column, dtype in new.dtypes
    )
    change_type = F.expr(
        f"""CASE WHEN previous IS NULL THEN 'inserted' WHEN next IS NULL THEN 'deleted'
                 WHEN NOT ({is_unchanged}) THEN 'updated' END"""
    )
    return (
        to_keyed_struct(old, "previous")
        .join(to_keyed_struct(new, "next"), "key", "full")
        .withColumns(
            {"row": F.coalesce("next", "previous"), "change_type": change_type}
        )
        .where("change_type IS NOT NULL")
        .select("row.*", "change_type", "previous")
    )


def prefer_existing_rows() -> list[Column]:
    """Return a sort order that ranks existing rows first, making an upsert insert-only."""
    return [F.asc("is_new")]


def compute_upsert_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column] = (),
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return changes for `incoming` rows that have a new key or outrank the existing row.

    Both inputs must be unique by key. Rows are ranked as in `deduplicate_by_key`; ties keep the
    existing row. If the existing key hashes can be broadcast, incoming rows with no matching hash
    skip the shuffle and sort. Both inputs are scanned more than once, so they should be file-backed.
    `repartition` restores the partitioning of `incoming` on the shuffled changes.
    """
    if existing.count() > BROADCAST_KEYS:
        return repartition(
            _resolve_upsert_conflicts(
                existing, incoming.select(existing.columns), key, order_by
            )
        )
    key_hashes_df = F.broadcast(existing.select(F.xxhash64(*key).alias("_taken")))
    hash_matches = F.xxhash64(*key) == F.col("_taken")
    inserts_df = incoming.join(key_hashes_df, hash_matches, "anti").withColumn(
        "change_type", F.lit("inserted")
    )
    matched_df = incoming.join(key_hashes_df, hash_matches, "semi").select(
        existing.columns
    )
    return union_by_name(
        repartition(_resolve_upsert_conflicts(existing, matched_df, key, order_by)),
        inserts_df,
    )


def _resolve_upsert_conflicts(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    tiebreakers = [
        F.asc_nulls_last(column) for column in incoming.columns if column not in key
    ]
    key_window = Window.partitionBy(*key).orderBy(*order_by, *tiebreakers, "is_new")
    old_df = existing.withColumn("is_new", F.lit(False))
    new_df = incoming.withColumn("is_new", F.lit(True))
    ranked_df = union_by_name(old_df, new_df).withColumns(
        {
            "place": F.row_number().over(key_window),
            "previous": F.lead(F.struct(*incoming.columns)).over(key_window),
        }
    )
    return ranked_df.where("place = 1 AND is_new").selectExpr(
        *incoming.columns,
        "IF(previous IS NULL, 'inserted', 'updated') AS change_type",
        "previous",
    )
