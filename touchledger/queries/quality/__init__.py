"""Data quality checks and reconciliations. Each query builds only the models it tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators import checks, cleaning, reconciliation, sessions, star
from touchledger.plans import suite
from touchledger.plans.build import build_warehouse, is_published, open_warehouse
from touchledger.plans.direct import RawTables
from touchledger.plans.models import MODELS
from touchledger.relational import union_by_name
from touchledger.sources.tables import Warehouse


def check_suite(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run all 79 checks on the published models and report each check's failures.

    Existing models in `target_dir` are tested as is. If any are missing, all are built first.
    """
    return suite.run_checks(
        _build_published_tables(spark, source_dir, target_dir)
    ).to_frame(spark)


def check_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report failures for the 15 declared checks on clean events and clean spend."""
    return _check_layer(spark, source_dir, "staging")


def check_intermediate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report failures for the 14 declared checks on sessions, daily channel totals and credit."""
    return _check_layer(spark, source_dir, "intermediate")


def check_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report failures for the 43 declared checks on the star schema and the report."""
    return _check_layer(spark, source_dir, "marts")


def check_findings(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the failing values and their row counts for all 72 declared checks."""
    return checks.find_violations(
        _build_published_tables(spark, source_dir, target_dir), suite.CHECKS
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the event names, channels and currencies in staging that are not accepted values."""
    tables = _build_models(spark, source_dir, "clean_events", "clean_ad_spend")
    value_checks = [
        check
        for check in suite.get_model_checks(*tables)
        if isinstance(check, checks.AcceptedValues)
    ]
    violations = checks.find_violations(tables, value_checks)
    return violations.selectExpr(
        "model", "column_names AS column_name", "bad_value", "row_count"
    )


def quarantine_events(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid events separately, and return one row per event and violated rule."""
    events = RawTables(spark, source_dir).events()
    quarantine = suite.quarantine_invalid_rows(
        "clean_events", events, Warehouse(spark, target_dir)
    ).quarantine
    key = ("user_pseudo_id", "ga_session_id", "event_name", "event_timestamp")
    reasons = quarantine.select(*key, F.inline("reasons"))
    return reasons.selectExpr(
        *key, "column_names AS column_name", "check_type", "bad_value"
    )


def check_credit_sums_to_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return conversions whose total credit or reported credit does not sum to one."""
    return _reconcile(spark, source_dir, "check_credit_sums_to_one")


def check_revenue_conserved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that all four attribution models exist and each one's total matches session revenue."""
    return _reconcile(spark, source_dir, "check_revenue_conserved")


def check_report_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the report's row count equals the number of channels times the number of days."""
    return _reconcile(spark, source_dir, "check_report_row_count")


def check_report_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile seven report totals against the underlying fact tables."""
    return _reconcile(spark, source_dir, "check_report_totals")


def check_last_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the (channel, day) pairs where last-touch revenue differs from purchase revenue."""
    return reconciliation.last_touch_departures(RawTables(spark, source_dir).report())


def check_spend_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the spend fact table against its source, with and without spend revisions."""
    raw = RawTables(spark, source_dir)
    fact, current = _build_fact_and_source(spark, source_dir, "fact_ad_spend")
    all_spend = union_by_name(
        raw.table("raw_ad_spend"), raw.table("ad_spend_revisions")
    )
    revised = star.channel_daily_spend(cleaning.get_latest_spend(all_spend))
    sources = {"current": current, "revised": revised}
    return _compare_with_sources(reconciliation.spend_fact_agreement, fact, sources)


def check_session_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the session fact table against its source, with and without late events."""
    raw = RawTables(spark, source_dir)
    fact, current = _build_fact_and_source(spark, source_dir, "fact_sessions")
    all_events = union_by_name(
        raw.table("raw_web_events"), raw.table("late_web_events")
    )
    events = sessions.session_events(all_events, needed_up_to="event_date")
    sources = {"current": current, "with_late": sessions.session_rollup(events)}
    return _compare_with_sources(reconciliation.session_fact_agreement, fact, sources)


def _build_published_tables(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> checks.Tables:
    if target_dir and is_published(spark, target_dir):
        return open_warehouse(spark, source_dir, target_dir)
    return build_warehouse(spark, source_dir, target_dir).tables


def _build_models(
    spark: SparkSession, source_dir: str, *models: str
) -> dict[str, DataFrame]:
    return build_warehouse(spark, source_dir, select=models).tables


def _build_fact_and_source(
    spark: SparkSession, source_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Build and write a fact table, and return it with its source model.

    Dimensions are skipped because they would also require the other raw feed.
    """
    fact_model = MODELS[name]
    source = _build_models(spark, source_dir, *fact_model.inputs)[fact_model.inputs[0]]
    return Warehouse(spark).store(name, fact_model.make(source)), source


def _check_layer(spark: SparkSession, source_dir: str, layer: str) -> DataFrame:
    models = [name for name, model in MODELS.items() if model.layer == layer]
    result = suite.run_checks(
        _build_models(spark, source_dir, *models), models, reconcile=False
    )
    return result.to_frame(spark).drop("passed")


def _reconcile(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    check = next(
        candidate for candidate in suite.RECONCILIATIONS if candidate.name == name
    )
    return check.comparison(_build_models(spark, source_dir, *check.inputs))


def _compare_with_sources(
    compare: Callable[..., DataFrame], fact: DataFrame, sources: dict[str, DataFrame]
) -> DataFrame:
    comparisons = [
        compare(fact, source).select(F.lit(version).alias("source_version"), "*")
        for version, source in sources.items()
    ]
    return union_by_name(*comparisons)
