"""Direct queries on the raw tables, for jobs that need one result and not the whole warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import cleaning, report, sessions
from touchledger.operators.journeys import JOURNEY_COLUMNS
from touchledger.relational import union_by_name
from touchledger.sources.scratch import materialize
from touchledger.sources.tables import read_source


class RawTables:
    """Reader for the raw tables in a directory, with the initial transformations most jobs need."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the named raw table, memoized so that its files are listed only once."""
        if name not in self._opened:
            self._opened[name] = read_source(self.spark, self.source_dir, name)
        return self._opened[name]

    def events(self) -> DataFrame:
        """Return cleaned events."""
        return cleaning.clean_events(self.table("raw_web_events"))

    def spend(self) -> DataFrame:
        """Return cleaned campaign spend."""
        return cleaning.clean_ad_spend(self.table("raw_ad_spend"))

    def session_events(self, needed_up_to: str | None = None) -> DataFrame:
        """Return cleaned session events. See `cleaning.nullify_unused_columns` for `needed_up_to`."""
        return sessions.session_events(self.table("raw_web_events"), needed_up_to)

    def sessions(self, needed_up_to: str | None = None) -> DataFrame:
        """Aggregate `session_events` into sessions."""
        return sessions.session_rollup(self.session_events(needed_up_to))

    def visits(self) -> DataFrame:
        """Return sessions pruned to `JOURNEY_COLUMNS`, which shuffles much less data."""
        return self.sessions(needed_up_to="channel").select(*JOURNEY_COLUMNS)

    def stored_visits(self) -> DataFrame:
        """Materialize `visits` for operators that read them several times."""
        return materialize(self.visits(), "visits")

    def report(self) -> DataFrame:
        """Build the daily channel report, bypassing the star schema and its per-touch credit rows."""
        visits = self.stored_visits()
        totals = union_by_name(
            report.session_totals(visits),
            report.compute_attributed_totals(visits),
            report.spend_totals(self.spend()),
        )
        return report.build_report_from_totals(materialize(totals, "channel-days"))

    def sales_report(self) -> DataFrame:
        """Build the report without attributed revenue, which avoids computing journeys."""
        totals = union_by_name(
            report.session_totals(self.visits()), report.spend_totals(self.spend())
        )
        return report.build_report_from_totals(materialize(totals, "channel-days"))
