"""Definitions of the twelve warehouse models, in dependency order."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchledger.operators import attribution, cleaning, report, sessions, star

SOURCES = ("raw_web_events", "raw_ad_spend")


@dataclass(frozen=True)
class Model:
    """A published dataset, built by applying `make` to the tables named in `inputs`.

    `amount` is the control total column, and `day` is the date column it can be partitioned by.
    `keyed_to` lists dimensions it references by foreign key but does not read. `gated_by` lists
    models that are not inputs, but that it must reconcile with before a gated build publishes it.
    """

    make: Callable[..., DataFrame]
    layer: str
    inputs: tuple[str, ...]
    amount: str | None = None
    day: str | None = None
    keyed_to: tuple[str, ...] = ()
    gated_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The model name, taken from the function that builds it."""
        return self.make.__name__

    @property
    def is_view(self) -> bool:
        """Whether to skip materialization: staging is as large as the raw data and read once."""
        return self.layer == "staging"

    @property
    def upstream(self) -> tuple[str, ...]:
        """The names of the models that must be built before this one."""
        return tuple(
            name for name in (*self.inputs, *self.keyed_to) if name not in SOURCES
        )


def _define_fact_model(
    transform: Callable[..., DataFrame],
    source: str,
    amount_col: str,
    date_col: str | None,
) -> Model:
    return Model(
        transform, "marts", (source,), amount_col, date_col, keyed_to=("dim_channel",)
    )


_REVENUE = "purchase_revenue_usd"
_CREDITED = "attributed_revenue_usd"
_DAILY_MODELS = ("channel_daily_sessions", "channel_daily_spend")
_STAR_MODELS = ("dim_channel", "dim_date", "fact_sessions", "fact_ad_spend")
_CREDIT_FACT_MODELS = ("fact_attribution_credit",)

MODELS = {
    model.name: model
    for model in (
        Model(
            cleaning.clean_events, "staging", ("raw_web_events",), "purchase_revenue"
        ),
        Model(cleaning.clean_ad_spend, "staging", ("raw_ad_spend",), "spend"),
        Model(
            sessions.session_rollup,
            "intermediate",
            ("clean_events",),
            _REVENUE,
            "session_date",
        ),
        Model(star.channel_daily_spend, "intermediate", ("clean_ad_spend",), "spend"),
        Model(
            star.channel_daily_sessions, "intermediate", ("session_rollup",), _REVENUE
        ),
        Model(
            attribution.attribution_credit,
            "intermediate",
            ("session_rollup",),
            _CREDITED,
            "touch_date",
        ),
        Model(star.dim_channel, "marts", _DAILY_MODELS),
        Model(star.dim_date, "marts", _DAILY_MODELS),
        _define_fact_model(
            star.fact_sessions, "session_rollup", _REVENUE, "session_date"
        ),
        _define_fact_model(star.fact_ad_spend, "channel_daily_spend", "spend", None),
        _define_fact_model(
            star.fact_attribution_credit, "attribution_credit", _CREDITED, "touch_date"
        ),
        Model(
            report.marketing_performance,
            "marts",
            _STAR_MODELS,
            _REVENUE,
            gated_by=_CREDIT_FACT_MODELS,
        ),
    )
}


def resolve_build_order(names: Iterable[str]) -> list[Model]:
    """Return the named models and their transitive dependencies, in build order."""
    required = set(names)
    if unknown := required - MODELS.keys():
        raise ValueError(
            f"Unknown model {min(unknown)!r}. Choose from: {', '.join(MODELS)}"
        )
    for model in reversed(MODELS.values()):
        if model.name in required:
            required.update(model.upstream)
    return [model for model in MODELS.values() if model.name in required]


def get_required_sources(models: Iterable[Model]) -> list[str]:
    """Return the raw tables that `models` depend on, directly or transitively."""
    input_names = {
        name
        for dep in resolve_build_order(model.name for model in models)
        for name in dep.inputs
    }
    return [name for name in SOURCES if name in input_names]
