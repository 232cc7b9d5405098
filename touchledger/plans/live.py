"""Incrementally refresh stored tables as late-arriving events and spend revisions are ingested.

    events -> sessions -> credit
                       -> user_credit -> daily_credit --.
                       -> daily_sessions ---------------+-> report
    spend  -> daily_spend ------------------------------'

Incoming batches are upserted into `events` and `spend`. Each downstream table recomputes only the
sessions, users or days that changed upstream, and writes the delta under the upstream table's
version number. Matching versions mean a table is up to date, so each step is idempotent, can be
deferred or resumed after a failure, and always produces the same result as a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.aggregates import sum_columns
from touchledger.functions.dates import utc_day
from touchledger.operators import cleaning, report
from touchledger.operators.attribution import attribution_credit
from touchledger.operators.changes import (
    compute_changes,
    prefer_existing_rows,
    compute_upsert_changes,
)
from touchledger.operators.cleaning import EVENT_KEY, SPEND_KEY
from touchledger.operators.journeys import JOURNEY_COLUMNS
from touchledger.operators.sessions import (
    SESSION_ID_COLUMNS,
    filter_identified_events,
    session_rollup,
)
from touchledger.operators.skew import KeySet, find_skewed_keys
from touchledger.relational import (
    build_day_filter,
    collect_distinct_days,
    deduplicate_by_key,
    union_by_name,
)
from touchledger.session import run_concurrently
from touchledger.sources import schemas
from touchledger.sources.keyed import KeyedTable
from touchledger.sources.scratch import materialize, scratch_scope
from touchledger.sources.tables import Warehouse, create_local_dataframe
from touchledger.vocabulary import DEFAULT_CHANNEL_TYPES, ChannelTypes

CHANNEL_DAY_KEY = ("channel", "date_day")

# Bucket events by session and hour: most sessions fit in one bucket, very long ones span them all.
HOUR_MICROS = 3_600_000_000
_HOUR_SQL_TEMPLATE = f"({{0}} - pmod({{0}}, {HOUR_MICROS})) DIV {HOUR_MICROS}"
SESSION_HOUR_KEY = (*SESSION_ID_COLUMNS, _HOUR_SQL_TEMPLATE.format("event_timestamp"))

# Maps (source, target, source changes) to (source rows to recompute from, affected target rows).
RefreshScope = Callable[
    [KeyedTable, KeyedTable, DataFrame], tuple[DataFrame, DataFrame]
]


class LiveWarehouse:
    """Incrementally maintained tables under `root`. Supports only one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        channel_types: ChannelTypes = DEFAULT_CHANNEL_TYPES,
    ):
        warehouse = Warehouse(spark, root)
        self.spark = spark
        self.root = warehouse.root
        self.channel_types = channel_types

        def open_table(
            name: str, key: Sequence[str], date_col: str = "date_day", **layout
        ) -> KeyedTable:
            return KeyedTable(spark, f"{self.root}/{name}", key, date_col, **layout)

        # Duplicates of an event may differ in `event_date`, but never in the timestamp's UTC day.
        self.events = open_table(
            "clean_events", EVENT_KEY, "utc_day", cluster=SESSION_HOUR_KEY
        )
        self.spend = open_table("clean_ad_spend", SPEND_KEY, "spend_date")
        self.sessions = open_table(
            "session_rollup",
            SESSION_ID_COLUMNS,
            "session_date",
            cluster=SESSION_ID_COLUMNS,
        )
        self.credit = open_table("attribution_credit", ["credit_key"], "touch_date")
        self.user_credit = open_table(
            "user_credit", ["user_pseudo_id", *CHANNEL_DAY_KEY]
        )
        self.daily_credit = open_table("daily_credit", CHANNEL_DAY_KEY)
        self.daily_sessions = open_table("daily_sessions", CHANNEL_DAY_KEY)
        self.daily_spend = open_table("daily_spend", CHANNEL_DAY_KEY)
        self.spend_vs_revenue = open_table("spend_vs_revenue", CHANNEL_DAY_KEY)
        self.report = warehouse.table("marketing_performance")

    def merge_events(self, raw_events: DataFrame, append_only: bool = False) -> None:
        """Clean and upsert a batch of events. Of conflicting duplicates, keep the smallest row.

        With `append_only`, existing rows always take precedence. The batch is read more than
        once, first for its keys, so it must not change during the merge.
        """
        event_day = utc_day(F.col("event_timestamp")).alias("utc_day")
        with scratch_scope(self.spark):
            keys_df = materialize(
                cleaning.flatten_events(raw_events).select(*EVENT_KEY, event_day),
                "keys",
            )
            cleaned_df = cleaning.clean_events(
                raw_events, arrange=partial(self._by_bucket, keys_df)
            )
            precedence = prefer_existing_rows() if append_only else ()
            self._merge(
                self.events, cleaned_df.select("*", event_day), precedence, keys_df
            )

    def merge_spend(self, raw_spend: DataFrame) -> None:
        """Clean and upsert vendor spend, keeping the latest revision in any arrival order."""
        self._merge(
            self.spend,
            cleaning.get_latest_spend(raw_spend),
            cleaning.prefer_latest_revision(),
        )

    def refresh_sessions(self) -> None:
        """Recompute the sessions whose events changed."""
        self._follow(
            self.events, self.sessions, _scope_to_changed_sessions, session_rollup
        )

    def restate_credit(self) -> None:
        """Recompute the credit rows of the users whose sessions changed."""
        self.refresh_sessions()
        self._follow(
            self.sessions, self.credit, _scope_to_changed_users, attribution_credit
        )

    def refresh_daily_credit(self) -> None:
        """Recompute attributed revenue for changed users, then the totals of their touch days."""
        self.refresh_sessions()
        self._follow(
            self.sessions,
            self.user_credit,
            _scope_to_changed_users,
            _compute_user_credit,
        )
        self._follow(
            self.user_credit,
            self.daily_credit,
            _scope_to_changed_days,
            _aggregate_daily_credit,
        )

    def refresh_daily_sessions(self) -> None:
        """Recompute session totals for days with inserted, updated or deleted sessions."""
        self.refresh_sessions()
        self._follow(
            self.sessions,
            self.daily_sessions,
            _scope_to_changed_days,
            report.session_totals,
        )

    def refresh_daily_spend(self) -> None:
        """Recompute spend totals for days with changed campaign rows."""
        self._follow(
            self.spend, self.daily_spend, _scope_to_changed_days, report.spend_totals
        )

    def refresh_report(self) -> list[date]:
        """Refresh the report and return the dates of the partitions that changed.

        The daily totals are small, so changed dates are found by diffing against the stored report.
        This handles added and removed channels and dates, and partial writes from failed runs.
        A source that has not been ingested yet is treated as empty.
        """
        if self.events.version is None:
            self.merge_events(
                create_local_dataframe(self.spark, [], schemas.WEB_EVENTS)
            )
        if self.spend.version is None:
            self.merge_spend(create_local_dataframe(self.spark, [], schemas.AD_SPEND))
        self.refresh_sessions()
        steps = (
            self.refresh_daily_credit,
            self.refresh_daily_sessions,
            self.refresh_daily_spend,
        )
        run_concurrently(self.spark, *steps)

        daily_tables = (self.daily_credit, self.daily_sessions, self.daily_spend)
        with scratch_scope(self.spark):
            totals_df = materialize(
                union_by_name(*[table.read() for table in daily_tables]), "channel-days"
            )
            report_df = materialize(
                report.build_report_from_totals(totals_df, self.channel_types), "report"
            )
            report_days = collect_distinct_days(report_df, "date_day")
            if not self.report.is_complete():
                self.report.replace(report_df, "date_day")
                return report_days
            changes = compute_changes(
                self.report.read(), report_df, ["channel_key", "date_day"]
            )
            changed_days = collect_distinct_days(changes, "date_day")
            updated_df = report_df.where(build_day_filter("date_day", changed_days))
            self.report.replace_days(
                updated_df, "date_day", emptied=set(changed_days) - set(report_days)
            )
            return changed_days

    def compact(self, only_if_due: bool = False) -> None:
        """Compact each table's change log into a snapshot that any engine can read."""
        for table in vars(self).values():
            if isinstance(table, KeyedTable) and (
                not only_if_due or table.is_due_for_compaction()
            ):
                table.compact()

    def _by_bucket(self, keys_df: DataFrame, flat_df: DataFrame) -> DataFrame:
        """Repartition a large batch by bucket so that cleaning and writing share one shuffle.

        Skewed sessions are deduplicated first so their duplicates do not overload a single task.
        """
        row_count = keys_df.count()
        if self.events.is_worth_buckets(row_count) and (
            skewed_keys := find_skewed_keys(keys_df, SESSION_ID_COLUMNS)
        ):
            flat_df = union_by_name(
                skewed_keys.outside(flat_df),
                deduplicate_by_key(skewed_keys.inside(flat_df), EVENT_KEY),
            )
        return self.events.arrange(flat_df, row_count)

    def _merge(
        self,
        table: KeyedTable,
        incoming_df: DataFrame,
        precedence: Sequence[Column] = (),
        keys_df: DataFrame | None = None,
    ) -> None:
        """Upsert `incoming_df`. Pass its materialized keys and dates to skip staging it in scratch."""
        version = table.version
        row_count = 0 if keys_df is None else keys_df.count()
        if version is None:
            table.write_snapshot(incoming_df, 0, row_count)
            return
        with scratch_scope(self.spark):
            if keys_df is None:
                keys_df = incoming_df = materialize(incoming_df, "arrived")
            day_filter = build_day_filter(
                table.day, collect_distinct_days(keys_df, table.day)
            )
            existing_df = materialize(
                table.matching(keys_df).where(day_filter), "rivals"
            )
            repartition = partial(table.arrange, expected_rows=row_count)
            changes = compute_upsert_changes(
                existing_df, incoming_df, table.key, precedence, repartition
            )
            table.write_changes(changes, version + 1, row_count)

    def _follow(
        self,
        source: KeyedTable,
        target: KeyedTable,
        scope: RefreshScope,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Refresh `target` to equal `transform(source)`, recomputing only the rows in `scope`."""
        source_version = source.version
        target_version = target.version
        if target_version == source_version:
            return
        with scratch_scope(self.spark):
            if target_version is None or not source.has_changes_since(target_version):
                target.write_snapshot(transform(source.read()), source_version)
            else:
                source_changes = source.changes(since=target_version)
                input_df, stale_df = scope(source, target, source_changes)
                changes = compute_changes(stale_df, transform(input_df), target.key)
                target.write_changes(
                    changes,
                    source_version,
                    source_changes.count() if target.cluster else 0,
                )


def _scope_to_changed_sessions(
    events: KeyedTable, sessions: KeyedTable, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the events and stale rollups of changed sessions, reading only the hours they span."""
    changed_events = filter_identified_events(changes).select(
        *SESSION_ID_COLUMNS, "event_timestamp"
    )
    session_ids = changed_events.select(*SESSION_ID_COLUMNS).distinct()
    stale_df = materialize(sessions.matching(session_ids), "outdated-sessions")
    start_hour, end_hour = (
        _HOUR_SQL_TEMPLATE.format(f"unix_micros(session_{bound}_ts)")
        for bound in ("start", "end")
    )
    hours_df = union_by_name(
        stale_df.selectExpr(
            *SESSION_ID_COLUMNS, f"explode(sequence({start_hour}, {end_hour})) AS hour"
        ),
        changed_events.selectExpr(*SESSION_HOUR_KEY).toDF(*SESSION_ID_COLUMNS, "hour"),
    ).withColumn("event_timestamp", F.col("hour") * HOUR_MICROS)
    days = collect_distinct_days(hours_df, utc_day(F.col("event_timestamp")))
    return (
        events.in_clusters_of(hours_df).where(build_day_filter("utc_day", days)),
        stale_df,
    )


def _scope_to_changed_users(
    sessions: KeyedTable, target: KeyedTable, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the full session history and target rows of users whose journeys changed.

    Sessions after a user's last purchase are not in a journey yet, so an always-active id (such as
    a kiosk) is recomputed only on a purchase or a change to its history, not on every batch.
    """
    journey_columns_changed = " OR ".join(
        f"{name} IS DISTINCT FROM previous.{name}" for name in JOURNEY_COLUMNS
    )
    changed_df = changes.where(journey_columns_changed).selectExpr(
        "user_pseudo_id",
        "least(session_start_ts, previous.session_start_ts) AS changed_at",
        "IF(previous.has_purchase, previous.session_start_ts, NULL) AS bought_at",
    )
    purchases_df = sessions.read().where("has_purchase")
    timestamps_df = union_by_name(
        changed_df,
        purchases_df.selectExpr("user_pseudo_id", "session_start_ts AS bought_at"),
    )
    user_flags_df = timestamps_df.groupBy("user_pseudo_id").agg(
        F.expr("min(changed_at) <= max(bought_at) AS in_a_journey")
    )
    affected_users = KeySet.of(
        user_flags_df.where("in_a_journey").select("user_pseudo_id")
    )
    history_df = materialize(
        affected_users.inside(sessions.read().select(*JOURNEY_COLUMNS)), "histories"
    )
    return history_df, affected_users.inside(target.read())


def _scope_to_changed_days(
    source: KeyedTable, target: KeyedTable, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all source and target rows for the current and previous dates of changed rows."""
    days = collect_distinct_days(
        changes, F.explode(F.array(source.day, f"previous.{source.day}"))
    )
    input_df = source.read().where(build_day_filter(source.day, days))
    return input_df, target.read().where(build_day_filter(target.day, days))


def _compute_user_credit(sessions: DataFrame) -> DataFrame:
    return report.compute_attributed_totals(sessions, per=["user_pseudo_id"])


def _aggregate_daily_credit(user_credit: DataFrame) -> DataFrame:
    measures = user_credit.drop("user_pseudo_id", *CHANNEL_DAY_KEY).columns
    return user_credit.groupBy(*CHANNEL_DAY_KEY).agg(*sum_columns(measures))
