"""Declarative data quality checks for arbitrary DataFrames.

Each check can return the rows that violate it. A list of checks is evaluated as a batch: a table's
row-level checks share one scan, and its foreign key checks share another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.relational import null_safe_join, union_by_name
from touchledger.sources.tables import create_local_dataframe

Tables = Mapping[str, DataFrame]
CHECK_ID_COLUMNS = ("model", "check_type", "column_names")


@dataclass(frozen=True)
class Check:
    """A constraint on `column` of the table `model`, for rows matching the SQL filter `where`."""

    model: str
    column: str
    where: str = field(default="true", kw_only=True)

    check_type: ClassVar[str]
    # Whether failures are counted per invalid row (True) or per distinct invalid value (False).
    counts_rows: ClassVar[bool] = True

    def violations(self, tables: Tables) -> DataFrame:
        """Return the full rows that fail the check."""
        raise NotImplementedError

    def finding(self, value: Column | None = None) -> list[Column]:
        """Return columns identifying the check and the invalid `value` (by default, the row's)."""
        return [
            F.lit(self.model).alias("model"),
            F.lit(self.check_type).alias("check_type"),
            F.lit(self.column).alias("column_names"),
            (self._value() if value is None else value)
            .cast("string")
            .alias("bad_value"),
        ]

    def _value(self) -> Column:
        return F.col(self.column)

    def _rows(self, tables: Tables) -> DataFrame:
        return tables[self.model].where(self.where)


class RowCheck(Check):
    """A check evaluated independently on each row."""

    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""
        return F.expr(self.where) & self._offends(F.col(self.column))

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.model].where(self.is_broken())

    def _offends(self, value: Column) -> Column:
        raise NotImplementedError


class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    check_type = "not_null"

    def _offends(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column is null or one of `values`."""

    values: tuple[str, ...]

    check_type = "accepted_values"
    counts_rows = False

    def _offends(self, value: Column) -> Column:
        return ~value.isin(*self.values)


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that the column is null or between `minimum` and `maximum`, inclusive."""

    minimum: float = float("-inf")
    maximum: float = float("inf")

    check_type = "accepted_range"

    def _offends(self, value: Column) -> Column:
        return ~value.between(self.minimum, self.maximum)


class KeyCheck(Check):
    """A check on key columns. Rows are pre-aggregated by key, so skewed keys add no extra cost."""

    @property
    def key(self) -> list[str]:
        """The names of the key columns."""
        return self.column.split(",")

    def bad_keys(self, tables: Tables) -> DataFrame:
        """Return the keys that fail the check, each with its `row_count`."""
        key_counts_df = (
            self._rows(tables).groupBy(*self.key).agg(F.count("*").alias("row_count"))
        )
        return self._offending(key_counts_df, tables)

    def violations(self, tables: Tables) -> DataFrame:
        return null_safe_join(
            self._rows(tables), self.bad_keys(tables), self.key, "left_semi"
        )

    def _offending(self, key_counts: DataFrame, tables: Tables) -> DataFrame:
        raise NotImplementedError


class Unique(KeyCheck):
    """Check that the column's non-null values are unique."""

    check_type = "unique"
    counts_rows = False

    def _offending(self, key_counts: DataFrame, tables: Tables) -> DataFrame:
        return key_counts.where(F.isnotnull(self.column)).where("row_count > 1")


class UniqueCombination(KeyCheck):
    """Check that the comma-separated columns form a unique composite key. Nulls compare equal."""

    check_type = "unique_combination"
    counts_rows = False

    def _offending(self, key_counts: DataFrame, tables: Tables) -> DataFrame:
        return key_counts.where("row_count > 1")

    def _value(self) -> Column:
        return F.to_json(F.struct(*self.key), {"ignoreNullFields": "false"})


@dataclass(frozen=True)
class Relationship(KeyCheck):
    """Check that every non-null foreign key exists in `parent_column` of the table `parent`."""

    parent: str
    parent_column: str

    check_type = "relationships"

    def _offending(self, key_counts: DataFrame, tables: Tables) -> DataFrame:
        parent_df = tables[self.parent].select(
            F.col(self.parent_column).alias(self.column)
        )
        return key_counts.where(F.isnotnull(self.column)).join(
            parent_df, self.column, "left_anti"
        )


def _build_violations_array(checks: Sequence[RowCheck]) -> Column:
    """Build an array with one violation struct for each check that the row fails."""
    violations = [
        F.when(check.is_broken(), F.struct(*check.finding())) for check in checks
    ]
    return F.array_compact(F.array(*violations))


def find_violations(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and invalid value, with the `row_count` of affected rows."""
    row_checks: dict[str, list[RowCheck]] = {}
    foreign_key_checks: dict[str, list[Relationship]] = {}
    result_dfs = []
    for check in checks:
        if isinstance(check, RowCheck):
            row_checks.setdefault(check.model, []).append(check)
        elif isinstance(check, Relationship):
            foreign_key_checks.setdefault(check.model, []).append(check)
        else:
            result_dfs.append(
                check.bad_keys(tables).select(*check.finding(), "row_count")
            )
    for model, model_checks in row_checks.items():
        invalid_df = tables[model].where(
            F.greatest(F.lit(False), *[c.is_broken() for c in model_checks])
        )
        violations_df = invalid_df.select(
            F.inline(_build_violations_array(model_checks))
        )
        result_dfs.append(
            violations_df.groupBy(*CHECK_ID_COLUMNS, "bad_value").agg(
                F.count("*").alias("row_count")
            )
        )
    return union_by_name(
        *result_dfs,
        *[
            _find_foreign_key_violations(tables, model_checks)
            for model_checks in foreign_key_checks.values()
        ],
    )


def _find_foreign_key_violations(
    tables: Tables, checks: Sequence[Relationship]
) -> DataFrame:
    """Find violations of all of a table's foreign keys in a single scan of that table.

    Each check has its own column and grouping set, so each count row has at most one non-null key.
    """
    keys = [f"key_{index}" for index in range(len(checks))]
    values = [F.when(F.expr(check.where), F.col(check.column)) for check in checks]
    foreign_keys_df = tables[checks[0].model].select(*values).toDF(*keys)
    key_counts_df = foreign_keys_df.groupingSets([[key] for key in keys], *keys).agg(
        F.count("*").alias("row_count")
    )
    parent_dfs = [
        tables[check.parent].selectExpr(
            f"{check.parent_column} AS {key}", "true AS is_known"
        )
        for check, key in zip(checks, keys, strict=True)
    ]
    violation = F.coalesce(
        *[
            F.when(F.isnotnull(key), F.struct(*check.finding(F.col(key))))
            for check, key in zip(checks, keys, strict=True)
        ]
    )
    return (
        union_by_name(key_counts_df, *parent_dfs)
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"), F.max("is_known").alias("is_known"))
        .where(F.isnull("is_known") & violation.isNotNull())
        .select(violation.alias("finding"), "row_count")
        .select("finding.*", "row_count")
    )


def count_check_failures(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of `failures`, including checks that pass."""
    violations_df = find_violations(tables, checks)
    counts_rows = F.col("check_type").isin(
        [check.check_type for check in checks if check.counts_rows]
    )
    all_checks_df = create_local_dataframe(
        violations_df.sparkSession,
        [(check.model, check.check_type, check.column, 0) for check in checks],
        "model STRING, check_type STRING, column_names STRING, failures BIGINT",
    )
    failures = F.when(counts_rows, F.col("row_count")).otherwise(1).alias("failures")
    failures_df = union_by_name(
        violations_df.select(*CHECK_ID_COLUMNS, failures), all_checks_df
    )
    return failures_df.groupBy(*CHECK_ID_COLUMNS).agg(
        F.sum("failures").alias("failures")
    )


def with_failure_reasons(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Add a `reasons` array column with one entry for each check that the row fails."""
    return df.withColumn("reasons", _build_violations_array(checks))
