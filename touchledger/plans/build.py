"""Full refresh of all twelve models from the two raw tables or from uploaded files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, wait
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger import __version__
from touchledger.functions.values import validate_channel_types
from touchledger.plans import suite
from touchledger.plans.models import (
    MODELS,
    Model,
    get_required_sources,
    resolve_build_order,
)
from touchledger.relational import union_by_name
from touchledger.session import in_parallel, run_concurrently
from touchledger.sources import uploads
from touchledger.sources.tables import (
    Warehouse,
    compute_fingerprint,
    publish_view,
    read_source,
    create_local_dataframe,
    table_path,
)
from touchledger.vocabulary import DEFAULT_CHANNEL_TYPES, ChannelTypes

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelOutcome:
    """A model's build action ('built', 'reused' or 'skipped') and its check results."""

    action: str
    checks: suite.SuiteResult | None = None

    @property
    def status(self) -> str:
        """One of 'skipped', 'failed' or 'passed'. Downstream models are built only on 'passed'."""
        if self.action == "skipped":
            return "skipped"
        return "passed" if self.checks is None or self.checks.passed else "failed"


@dataclass(frozen=True)
class BuildResult:
    """The published `tables` of a build and the `outcomes` of its models."""

    spark: SparkSession
    tables: dict[str, DataFrame]
    outcomes: dict[str, ModelOutcome]

    @property
    def succeeded(self) -> bool:
        """Whether every model was published and no check failed."""
        return all(outcome.status == "passed" for outcome in self.outcomes.values())

    def summary(self, include_views: bool = True) -> DataFrame:
        """Return one row per model with its outcome and its published row count and USD total.

        `include_views` requires a scan of the raw data.
        """
        included = {
            name: o
            for name, o in self.outcomes.items()
            if include_views or not MODELS[name].is_view
        }
        outcome_rows = [
            (
                name,
                MODELS[name].layer,
                "view" if MODELS[name].is_view else "table",
                outcome.action,
                outcome.status,
                None if outcome.checks is None else len(outcome.checks.failed),
            )
            for name, outcome in included.items()
        ]
        schema = """model STRING, layer STRING, stored_as STRING, action STRING, status STRING,
                    failed_checks BIGINT"""
        stats = union_by_name(
            *[self._contents(MODELS[name]) for name in included if name in self.tables]
        )
        return create_local_dataframe(self.spark, outcome_rows, schema).join(
            stats, "model", "left"
        )

    def _contents(self, model: Model) -> DataFrame:
        amount = F.sum(model.amount) if model.amount else F.lit(None).cast("double")
        stats = self.tables[model.name].agg(
            F.count("*").alias("row_count"), amount.alias("amount_usd")
        )
        return stats.withColumn("model", F.lit(model.name))


def build_warehouse(
    spark: SparkSession,
    source_dir: str | None,
    target_dir: str | None = None,
    *,
    select: Iterable[str] = tuple(MODELS),
    gated: bool = False,
    screened: bool = False,
    resume: bool = False,
    by_day: bool = False,
    channel_types: ChannelTypes = DEFAULT_CHANNEL_TYPES,
    given: Mapping[str, DataFrame] | None = None,
) -> BuildResult:
    """Publish the models in `select` and their dependencies from the raw tables in `source_dir`.

    Staging models become views; every other model overwrites its table in `target_dir`.
    Independent models are built concurrently.

    * `gated`: run each model's data quality checks, and skip models downstream of a failure.
    * `screened`: quarantine staging rows that fail validation and continue with the valid rows.
    * `resume`: reuse the tables that a previous run completed from the same input files.
    * `by_day`: partition the session and credit tables by day.
    * `channel_types`: which channels are Paid and which Unpaid; all others are Unmapped.
    * `given`: DataFrames that override raw tables or models. Such a build cannot be resumed.
    """
    validate_channel_types(channel_types)
    warehouse, given = Warehouse(spark, target_dir), given or {}
    models = resolve_build_order(select)
    if gated:
        check_dependencies = {
            name
            for model in models
            for name in suite.get_check_dependencies(model.name)
        }
        models = resolve_build_order(
            {model.name for model in models} | check_dependencies
        )
    tables = {
        name: given[name] if name in given else read_source(spark, source_dir, name)
        for name in get_required_sources(models)
    }
    fingerprints: dict[str, Future] = {}
    outcomes: dict[str, Future[ModelOutcome]] = {}

    def compute_model(model: Model) -> DataFrame:
        if model.name in given:
            return given[model.name]
        settings = (
            {"channel_types": channel_types} if model.name == "dim_channel" else {}
        )
        return model.make(*[tables[name] for name in model.inputs], **settings)

    def get_source_fingerprint(name: str) -> object:
        return (
            uuid4().hex
            if given
            else compute_fingerprint(spark, table_path(source_dir, name))
        )

    def publish_model(model: Model) -> tuple[str, DataFrame]:
        if model.is_view:
            df = compute_model(model)
            output_df = (
                suite.quarantine_invalid_rows(model.name, df, warehouse).valid
                if screened
                else df
            )
            return "built", publish_view(model.name, output_df)
        table = warehouse.table(model.name)
        source_fingerprints = [
            fingerprints[name].result() for name in get_required_sources([model])
        ]
        build_signature = repr(
            (
                __version__,
                screened,
                by_day,
                sorted(channel_types.items()),
                source_fingerprints,
            )
        )
        table.recover()
        if resume and table.is_built_from(build_signature):
            return "reused", table.read()
        partition_by = model.day if by_day else None
        return "built", table.replace(
            compute_model(model), partition_by, origin=build_signature
        )

    def build_model(model: Model) -> ModelOutcome:
        dependencies = (*model.upstream, *model.gated_by) if gated else model.upstream
        if any(outcomes[name].result().status != "passed" for name in dependencies):
            return ModelOutcome("skipped")
        action, tables[model.name] = publish_model(model)
        log.info("%s %s", action, model.name)
        if not gated:
            return ModelOutcome(action)
        wait([outcomes[name] for name in suite.get_check_dependencies(model.name)])
        return ModelOutcome(action, suite.run_checks(tables, [model.name]))

    with in_parallel(spark) as submit:
        for name in get_required_sources(
            model for model in models if not model.is_view
        ):
            fingerprints[name] = submit(get_source_fingerprint, name)
        for model in models:
            outcomes[model.name] = submit(build_model, model)
    return BuildResult(
        spark,
        {name: tables[name] for name in outcomes if name in tables},
        {name: outcome.result() for name, outcome in outcomes.items()},
    )


def is_published(spark: SparkSession, target_dir: str) -> bool:
    """Return whether every model table in `target_dir` has been completely written."""
    warehouse = Warehouse(spark, target_dir)
    table_names = (name for name, model in MODELS.items() if not model.is_view)
    return all(warehouse.table(name).is_complete() for name in table_names)


def open_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str
) -> dict[str, DataFrame]:
    """Load the models of a previous build and register each as a SQL view under its name."""
    view_names = [name for name, model in MODELS.items() if model.is_view]
    views = build_warehouse(spark, source_dir, target_dir, select=view_names).tables
    warehouse = Warehouse(spark, target_dir)
    table_names = [name for name in MODELS if name not in views]
    return views | {
        name: publish_view(name, warehouse.table(name).read()) for name in table_names
    }


def build_from_files(
    spark: SparkSession, event_dir: str, spend_dir: str, target_dir: str, **options
) -> BuildResult:
    """Load both upload directories into raw tables in `target_dir`, then build the models there.

    `options` are passed to `build_warehouse`. `resume` also reuses a completed load of the same files.
    """
    warehouse = Warehouse(spark, target_dir)
    resume = options.get("resume", False)
    run_concurrently(
        spark,
        lambda: uploads.load_event_files(event_dir, warehouse, resume),
        lambda: uploads.load_spend_files(spend_dir, warehouse, resume),
    )
    return build_warehouse(spark, target_dir, target_dir, **options)
