"""The warehouse's 79 data quality checks: 72 declarative checks and 7 reconciliations."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.credit import MODEL_NAMES
from touchledger.operators import reconciliation
from touchledger.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    RowCheck,
    Tables,
    Unique,
    UniqueCombination,
    count_check_failures,
    with_failure_reasons,
)
from touchledger.plans.models import MODELS
from touchledger.session import in_parallel
from touchledger.sources.scratch import materialize, scratch_scope
from touchledger.sources.tables import Warehouse, create_local_dataframe
from touchledger.vocabulary import (
    CHANNEL_TYPES,
    CHANNELS,
    CURRENCY,
    FUNNEL_STEPS,
    SPEND_CHANNELS,
)

log = logging.getLogger(__name__)


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [NotNull(model, column) for column in columns]


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [NotNull(model, column), Unique(model, column)]


def _accepted_values_checks(
    model: str, column: str, values: tuple[str, ...]
) -> list[Check]:
    return [NotNull(model, column), AcceptedValues(model, column, values)]


def _foreign_key_checks(
    model: str, column: str, parent: str, parent_column: str
) -> list[Check]:
    return [NotNull(model, column), Relationship(model, column, parent, parent_column)]


def _dimension_key_checks(model: str, date_column: str) -> list[Check]:
    return [
        *_foreign_key_checks(model, "channel_key", "dim_channel", "channel_key"),
        *_foreign_key_checks(model, date_column, "dim_date", "date_day"),
    ]


_CREDIT_FACT = "fact_attribution_credit"
_REPORT = "marketing_performance"

CHECKS = (
    *_not_null_checks(
        "clean_events", "event_date", "event_timestamp", "ga_session_id", "country"
    ),
    *_accepted_values_checks("clean_events", "event_name", FUNNEL_STEPS),
    *_accepted_values_checks("clean_events", "channel", CHANNELS),
    AcceptedValues("clean_events", "currency", (CURRENCY,)),
    UniqueCombination(
        "clean_events", "user_pseudo_id,ga_session_id,event_name,event_timestamp"
    ),
    NotNull("clean_ad_spend", "spend_date"),
    *_accepted_values_checks("clean_ad_spend", "channel", SPEND_CHANNELS),
    AcceptedRange("clean_ad_spend", "spend", minimum=0),
    UniqueCombination("clean_ad_spend", "spend_date,channel,campaign"),
    *_primary_key_checks("session_rollup", "session_key"),
    *_not_null_checks("session_rollup", "user_pseudo_id", "session_start_ts"),
    *_not_null_checks("channel_daily_spend", "spend_date", "channel"),
    UniqueCombination("channel_daily_spend", "spend_date,channel"),
    *_not_null_checks("channel_daily_sessions", "session_date", "channel"),
    UniqueCombination("channel_daily_sessions", "session_date,channel"),
    *_primary_key_checks("attribution_credit", "credit_key"),
    NotNull("attribution_credit", "channel"),
    AcceptedValues("attribution_credit", "attribution_model", MODEL_NAMES),
    *_primary_key_checks("dim_channel", "channel_key"),
    *_accepted_values_checks("dim_channel", "channel_name", CHANNELS),
    Unique("dim_channel", "channel_name"),
    *_accepted_values_checks("dim_channel", "channel_type", CHANNEL_TYPES),
    *_primary_key_checks("dim_date", "date_day"),
    *_primary_key_checks("fact_sessions", "session_key"),
    *_dimension_key_checks("fact_sessions", "session_date"),
    *_dimension_key_checks("fact_ad_spend", "spend_date"),
    UniqueCombination("fact_ad_spend", "spend_date,channel_key"),
    AcceptedRange("fact_ad_spend", "spend", minimum=0),
    *_primary_key_checks(_CREDIT_FACT, "credit_key"),
    *_foreign_key_checks(
        _CREDIT_FACT, "conversion_session_key", "fact_sessions", "session_key"
    ),
    *_foreign_key_checks(
        _CREDIT_FACT, "touch_session_key", "fact_sessions", "session_key"
    ),
    *_dimension_key_checks(_CREDIT_FACT, "touch_date"),
    *_accepted_values_checks(_CREDIT_FACT, "attribution_model", MODEL_NAMES),
    *_dimension_key_checks(_REPORT, "date_day"),
    UniqueCombination(_REPORT, "date_day,channel_key"),
    *_not_null_checks(_REPORT, "channel_name", "sessions", "purchase_revenue_usd"),
    *_accepted_values_checks(_REPORT, "channel_type", CHANNEL_TYPES),
)


@dataclass(frozen=True)
class Reconciliation:
    """A check that compares the tables in `inputs` to validate the first one.

    Each comparison row matching the SQL predicate `failing` counts as one failure. With
    `single_verdict`, all matching rows together count as a single failure.
    """

    name: str
    compare: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    failing: str = "NOT passed"
    single_verdict: bool = False

    @property
    def model(self) -> str:
        """The model that failures are reported against."""
        return self.inputs[0]

    def comparison(self, tables: Tables) -> DataFrame:
        """Return a DataFrame of the compared values."""
        return self.compare(*[tables[name] for name in self.inputs])

    def failures(self, tables: Tables) -> int:
        """Run the comparison and count its failures."""
        failure_count = self.comparison(tables).where(self.failing).count()
        return min(failure_count, 1) if self.single_verdict else failure_count


RECONCILIATIONS = (
    Reconciliation(
        "check_credit_sums_to_one",
        reconciliation.unbalanced_credit,
        ("attribution_credit",),
        failing="scope = 'all'",
    ),
    Reconciliation(
        "check_revenue_conserved",
        reconciliation.revenue_conservation,
        (_CREDIT_FACT, "fact_sessions"),
        failing="scope = 'all' AND NOT passed",
    ),
    Reconciliation(
        "check_spend_fact",
        reconciliation.spend_fact_agreement,
        ("fact_ad_spend", "channel_daily_spend"),
    ),
    Reconciliation(
        "check_session_fact",
        reconciliation.session_fact_agreement,
        ("fact_sessions", "session_rollup"),
    ),
    Reconciliation(
        "check_last_touch",
        reconciliation.last_touch_departures,
        (_REPORT,),
        failing="true",
    ),
    Reconciliation(
        "check_report_row_count",
        reconciliation.report_row_count,
        (_REPORT, "dim_channel", "dim_date"),
    ),
    Reconciliation(
        "check_report_totals",
        reconciliation.report_totals,
        (_REPORT, "fact_sessions", "fact_ad_spend", _CREDIT_FACT),
        single_verdict=True,
    ),
)


class CheckResult(NamedTuple):
    """The failure count of a single check."""

    model: str
    check_type: str
    column_names: str
    failures: int


@dataclass(frozen=True)
class SuiteResult:
    """The results of a set of checks."""

    results: tuple[CheckResult, ...]

    @property
    def failed(self) -> list[CheckResult]:
        """The results with at least one failure."""
        return [result for result in self.results if result.failures]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        schema = "model STRING, check_type STRING, column_names STRING, failures BIGINT"
        return create_local_dataframe(spark, self.results, schema).selectExpr(
            "*", "failures = 0 AS passed"
        )


def get_model_checks(*models: str) -> list[Check]:
    """Return the declarative checks for the given models."""
    return [check for check in CHECKS if check.model in models]


def get_check_dependencies(model: str) -> set[str]:
    """Return the other models read by the checks for `model`."""
    parents = {
        check.parent
        for check in get_model_checks(model)
        if isinstance(check, Relationship)
    }
    recon_inputs = {
        name
        for recon in RECONCILIATIONS
        if recon.model == model
        for name in recon.inputs
    }
    return (parents | recon_inputs) - {model}


def run_checks(
    tables: Tables, models: Iterable[str] = tuple(MODELS), reconcile: bool = True
) -> SuiteResult:
    """Run all checks for `models` without stopping at the first failed check."""
    models = list(models)

    def run_model_checks(model: str) -> list[CheckResult]:
        return [
            CheckResult(*row)
            for row in count_check_failures(tables, get_model_checks(model)).collect()
        ]

    def run_reconciliation(recon: Reconciliation) -> list[CheckResult]:
        return [CheckResult(recon.model, recon.name, "", recon.failures(tables))]

    with in_parallel(tables[models[0]].sparkSession) as submit:
        futures = [submit(run_model_checks, model) for model in models]
        if reconcile:
            futures += [
                submit(run_reconciliation, recon)
                for recon in RECONCILIATIONS
                if recon.model in models
            ]
    suite_result = SuiteResult(
        tuple(result for future in futures for result in future.result())
    )
    if not suite_result.passed:
        failed_models = ", ".join(
            dict.fromkeys(result.model for result in suite_result.failed)
        )
        log.warning("%d checks failed, in %s", len(suite_result.failed), failed_models)
    return suite_result


class QuarantineResult(NamedTuple):
    """Rows that pass every row-level check, and quarantined rows with their failure `reasons`."""

    valid: DataFrame
    quarantine: DataFrame


def quarantine_invalid_rows(
    model: str, df: DataFrame, warehouse: Warehouse
) -> QuarantineResult:
    """Split `df` into `<model>_valid` and `<model>_quarantine` tables using row-level checks."""
    row_checks = [
        check for check in get_model_checks(model) if isinstance(check, RowCheck)
    ]
    with scratch_scope(warehouse.spark):
        checked_df = materialize(with_failure_reasons(df, row_checks), "screened")
        valid_df = checked_df.where("size(reasons) = 0").drop("reasons")
        return QuarantineResult(
            warehouse.store(f"{model}_valid", valid_df),
            warehouse.store(
                f"{model}_quarantine", checked_df.where("size(reasons) > 0")
            ),
        )
