"""Skew-aware windows and joins that stay parallel when one key holds a large share of the rows.

A window sends each group to one task, which works for a typical user but not for a hot key such as
the id shared by all kiosks. These helpers count rows per key first. Non-skewed groups use the
standard plan, skewed groups are spread over many tasks, and both paths give the same exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from touchledger.relational import null_safe_join
from touchledger.sources.scratch import materialize

SKEW_THRESHOLD_SETTING = "spark.touchledger.giantGroupRows"
DEFAULT_SKEW_THRESHOLD = 50_000

# Broadcast up to this many keys. Larger sets of skewed keys are replicated to every salt bucket.
BROADCAST_KEYS = 1_000_000
NUM_SALT_BUCKETS = 64


@dataclass(frozen=True)
class KeySet:
    """A materialized table of distinct `keys`, joined so that no task gets a whole skewed group.

    Joins are null-safe. `all_giants` indicates that every key is known to be skewed.
    """

    keys: DataFrame
    size: int
    all_giants: bool = False

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Materialize `keys`, which must be distinct, as a key set."""
        materialized = materialize(keys, "keys")
        return cls(materialized, materialized.count())

    def __bool__(self) -> bool:
        return self.size > 0

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self.join(rows, self.keys, "semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return self.join(rows, self.keys, "anti") if self else rows

    def join(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join `rows` to `lookup`, which must have at most one row per key and no keys outside the set."""
        key = self.keys.columns
        if self.size <= BROADCAST_KEYS:
            return null_safe_join(rows, F.broadcast(lookup), key, how)
        if not self.all_giants:
            return skew_aware_join(rows, lookup, key, how=how)
        salted = rows.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
        return null_safe_join(salted, replicated, [*key, "_salt"], how).drop("_salt")


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is considered skewed."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)))


def find_skewed_keys(rows: DataFrame, key: Sequence[str]) -> KeySet:
    """Return every key whose exact row count exceeds the skew threshold."""
    key_counts = rows.groupBy(*key).count()
    skewed_keys = key_counts.where(
        F.col("count") > get_skew_threshold(rows.sparkSession)
    ).select(*key)
    return replace(KeySet.of(skewed_keys), all_giants=True)


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    skewed_keys: KeySet | None = None,
    how: str = "left",
) -> DataFrame:
    """Null-safe join the materialized `rows` to `lookup`, which has one row per key.

    Skewed groups stay spread over many tasks. Pass `skewed_keys` if they are already known.
    """
    skewed_keys = find_skewed_keys(rows, key) if skewed_keys is None else skewed_keys
    non_skewed = null_safe_join(skewed_keys.outside(rows), lookup, key, how)
    if not skewed_keys:
        return non_skewed
    return non_skewed.unionByName(
        skewed_keys.join(skewed_keys.inside(rows), skewed_keys.inside(lookup), how)
    )


def with_group_totals(
    rows: DataFrame, key: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to the materialized `rows`. Each may reference earlier ones."""
    skewed_keys = find_skewed_keys(rows, key)
    non_skewed = skewed_keys.outside(rows)
    for name, aggregate in aggregates.items():
        non_skewed = non_skewed.withColumn(
            name, aggregate.over(Window.partitionBy(*key))
        )
    if not skewed_keys:
        return non_skewed

    skewed = materialize(skewed_keys.inside(rows), "giants")
    for name, aggregate in aggregates.items():
        group_totals = materialize(
            skewed.groupBy(*key).agg(aggregate.alias(name)), name
        )
        skewed = skewed_keys.join(skewed, group_totals, "left")
    return non_skewed.unionByName(skewed)


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate that can be computed per slice and then merged.

    `over_rows` aggregates the rows of one slice, `over_pieces` merges the partial results of
    several slices, and `combine` merges the result for preceding slices with the current slice's.
    """

    over_rows: Column
    over_pieces: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> PartialAggregate:
    """Return an aggregate for the sum of `value`, which is null until a non-null value is seen."""
    return PartialAggregate(
        F.sum(value),
        F.sum,
        lambda acc, current: F.coalesce(acc + current, acc, current),
    )


def highest(value: Column) -> PartialAggregate:
    """Return an aggregate for the maximum non-null `value`."""
    return PartialAggregate(F.max(value), F.max, F.greatest)


def lowest(value: Column) -> PartialAggregate:
    """Return an aggregate for the minimum non-null `value`."""
    return PartialAggregate(F.min(value), F.min, F.least)


def labels(value: Column) -> PartialAggregate:
    """Collect the distinct non-null values of a low-cardinality column such as channel or date."""
    return PartialAggregate(
        F.collect_set(value),
        F.collect_set,
        lambda acc, current: F.array_union(F.flatten(acc), current),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `key` and sorted by `order`, for computing running aggregates.

    Non-skewed groups are shuffled once, however many aggregates follow. Skewed groups are range
    partitioned into consecutive slices of roughly equal size, regardless of how their rows are
    distributed over time. A running aggregate is then computed within each slice and combined
    with the subtotals of the preceding slices.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    plain: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> Timeline:
        """Build a timeline from `rows`, which are read more than once and should be materialized."""
        skewed_keys = find_skewed_keys(rows, key)
        if not skewed_keys:
            return cls(tuple(key), tuple(order), rows)
        range_partitioned = skewed_keys.inside(rows).repartitionByRange(*key, *order)
        # Materialize the slice ids because range partition boundaries are non-deterministic.
        sliced = materialize(
            range_partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
        )
        (max_slice_id,) = sliced.agg(F.max("_slice")).first()
        partitioned_by_slice = sliced.repartitionById(max_slice_id + 1, "_slice")
        return cls(
            tuple(key), tuple(order), skewed_keys.outside(rows), partitioned_by_slice
        )

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns other than those of `key` and `order`."""
        return self._on_both_routes(lambda rows: rows.withColumns(columns))

    def where(self, condition: Column | str) -> Timeline:
        """Filter rows by `condition`."""
        return self._on_both_routes(lambda rows: rows.where(condition))

    def running(
        self,
        *,
        within: Sequence[str] = (),
        backward: bool = False,
        inclusive: bool = True,
        **aggregates: PartialAggregate,
    ) -> Timeline:
        """Add a column for each aggregate, computed over the group's rows up to the current row.

        `within` adds columns to the partition key. `backward` reverses the sort order. The current
        row is excluded unless `inclusive` is true.
        """
        group_key = (*self.key, *within)

        def add_running_aggregates(
            rows: DataFrame, partition_by: Sequence[str]
        ) -> DataFrame:
            window = _build_running_window(
                partition_by, self.order, backward, inclusive
            )
            return rows.withColumns(
                {name: agg.over_rows.over(window) for name, agg in aggregates.items()}
            )

        non_skewed = add_running_aggregates(self.plain, group_key)
        if self.sliced is None:
            return replace(self, plain=non_skewed)

        slice_key = (*group_key, "_slice")
        subtotals = self.sliced.groupBy(*slice_key).agg(
            *[agg.over_rows.alias(name) for name, agg in aggregates.items()]
        )
        preceding_slices = _build_running_window(
            group_key, ["_slice"], backward, inclusive=False
        )
        prefix_columns = [
            agg.over_pieces(name).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        ]
        prefix_totals = materialize(
            subtotals.select(*slice_key, F.struct(*prefix_columns).alias("_carry")),
            "carry",
        )
        combined = {
            name: agg.combine(F.col(f"_carry.{name}"), F.col(name))
            for name, agg in aggregates.items()
        }
        sliced = null_safe_join(
            add_running_aggregates(self.sliced, slice_key),
            prefix_totals,
            slice_key,
            "left",
        )
        return replace(
            self, plain=non_skewed, sliced=sliced.withColumns(combined).drop("_carry")
        )

    def rows(self) -> DataFrame:
        """Return all rows, in no particular order."""
        if self.sliced is None:
            return self.plain
        return self.plain.unionByName(self.sliced.drop("_slice"))

    def _on_both_routes(self, step: Callable[[DataFrame], DataFrame]) -> Timeline:
        sliced = None if self.sliced is None else step(self.sliced)
        return replace(self, plain=step(self.plain), sliced=sliced)


def _build_running_window(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    backward: bool,
    inclusive: bool,
) -> WindowSpec:
    direction = F.desc if backward else F.asc
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
