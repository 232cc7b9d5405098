"""Incremental refreshes match a full rebuild despite reordering, replays and failures."""

import re
from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows, physical_plan, run_sql, shuffled_columns
from tests.shop import (
    event,
    make_df,
    to_utc_datetime,
    make_edge_case_shop,
    make_small_shop,
    spend,
    write_shop,
)
from touchledger.operators.attribution import attribution_credit
from touchledger.operators.changes import compute_upsert_changes
from touchledger.plans.live import LiveWarehouse
from touchledger.queries import build_standalone_sql
from touchledger.sources import files, keyed
from touchledger.sources.tables import create_local_dataframe


def loaded(spark, root, tables) -> LiveWarehouse:
    live = LiveWarehouse(spark, str(root))
    live.merge_events(make_df(spark, tables["raw_web_events"]))
    live.merge_spend(make_df(spark, tables.get("raw_ad_spend", []), "raw_ad_spend"))
    return live


def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_out_of_order_and_replayed_batches_match_rebuild_after_compaction(
    spark, odd_dir, tmp_path
):
    tables = make_edge_case_shop()
    live = LiveWarehouse(spark, str(tmp_path))
    events = tables["late_web_events"] + tables["raw_web_events"]
    for batch_index in (2, 0, 1):
        live.merge_events(make_df(spark, events[batch_index::3]))
        live.restate_credit()
        if batch_index == 0:
            live.compact()
    version = live.events.version
    live.merge_events(make_df(spark, events[2::3]))
    live.restate_credit()

    assert live.events.changes(since=version).isEmpty()
    assert live.credit.changes(since=version).isEmpty()
    assert_same_rows(
        live.credit.read(),
        run_sql(build_standalone_sql("rebuilt_attribution_credit"), odd_dir),
    )


def test_compaction_writes_parquet_snapshot_at_version_threshold(spark, monkeypatch):
    monkeypatch.setattr(keyed, "VERSIONS_BEFORE_COMPACTION", 2)
    live, compaction_due = LiveWarehouse(spark), []
    for cost in (3.0, 2.0, 1.0):
        live.merge_spend(
            make_df(spark, [spend("20260703", "Social", "k", cost)], "raw_ad_spend")
        )
        compaction_due.append(live.spend.is_due_for_compaction())
        live.compact(only_if_due=True)
    assert (
        compaction_due == [False, False, True]
        and not live.spend.is_due_for_compaction()
    )
    snapshot_df = spark.read.parquet(f"{live.spend.path}/snapshot-00000002")
    assert snapshot_df.select("spend").collect() == [(1.0,)]


def test_downstream_table_is_rebuilt_when_unread_changes_expire(spark, tmp_path):
    live = LiveWarehouse(spark, str(tmp_path))
    for day in ("20260701", "20260702", "20260703"):
        live.merge_spend(
            make_df(spark, [spend(day, "Social", "k", 1.0)], "raw_ad_spend")
        )
        live.compact()
        if live.daily_spend.version is None:
            live.refresh_daily_spend()
    assert live.spend.has_changes_since(1) and not live.spend.has_changes_since(0)

    reopened = LiveWarehouse(spark, str(tmp_path))
    reopened.refresh_daily_spend()
    assert sorted(
        row.date_day.day for row in reopened.daily_spend.read().collect()
    ) == [1, 2, 3]


def test_change_directory_count_stays_small_across_many_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "KEEP_SUPERSEDED_SECONDS", 0)
    (tmp_path / "not-ours").mkdir()
    table = keyed.KeyedTable(spark, str(tmp_path), ["id"], "day")
    table.write_snapshot(spark.range(0, 10, 1, 1).selectExpr("id", "0 AS day"))
    for version in range(1, 61):
        change_sql = (
            f"SELECT {version % 7}L AS id, {version} AS day, 'updated' AS change_type"
        )
        table.write_changes(spark.sql(change_sql), version)
        assert len(list(tmp_path.glob("changes-*"))) <= 9
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 10
    assert sorted(day for _, day in table.read().collect()) == [0, 0, 0, *range(54, 61)]
    assert sorted(row.version for row in table.changes(since=13).collect()) == [
        *range(14, 61)
    ]
    assert (tmp_path / "not-ours").is_dir()


def test_reader_keeps_its_snapshot_when_table_is_rewritten(spark, tmp_path):
    table = keyed.KeyedTable(spark, str(tmp_path), ["id"], "id")
    table.write_snapshot(spark.range(3))
    old_snapshot_df = table.read()
    table.write_snapshot(spark.range(5))
    assert (old_snapshot_df.count(), table.read().count()) == (3, 5)


def test_credit_is_restated_only_for_users_with_changed_journeys(
    spark, tmp_path, monkeypatch
):
    live = loaded(spark, tmp_path, make_small_shop())
    restated_users = []
    live.restate_credit()

    def spy_attribution_credit(sessions):
        restated_users.extend(sessions.select("user_pseudo_id").distinct().collect())
        return attribution_credit(sessions)

    monkeypatch.setattr(
        "touchledger.plans.live.attribution_credit", spy_attribution_credit
    )
    live.merge_events(
        make_df(spark, [event("a", 8, "07-09 10:00"), event("b", 8, "07-04 11:00")])
    )
    live.restate_credit()
    assert restated_users == [("b",)]


def test_older_revision_never_overwrites_newer_revision(spark, odd_dir):
    tables = make_edge_case_shop()
    live = LiveWarehouse(spark)
    revisions = sorted(tables["ad_spend_revisions"], key=lambda row: row["revised_at"])
    for batch in (revisions[30:], revisions[:30], revisions[:40]):
        live.merge_spend(make_df(spark, batch, "ad_spend_revisions"))
    live.merge_spend(make_df(spark, tables["raw_ad_spend"], "raw_ad_spend"))
    assert_same_rows(
        live.spend.read(),
        run_sql(build_standalone_sql("upsert_spend_revisions"), odd_dir),
    )


def test_refresh_writes_only_changed_rows_and_partitions(spark, tmp_path):
    live = loaded(spark, tmp_path, make_small_shop())
    assert len(live.refresh_report()) == 5
    files_before = set(tmp_path.rglob("part-*"))

    live.merge_events(
        make_df(spark, [event("b", 2, "07-04 11:05", "purchase", revenue=2.0)])
    )
    revision_fields = {"revision_id": 1, "revised_at": to_utc_datetime("07-09 08:00")}
    revision = spend("20260707", "Referral", "k6", 3.0, **revision_fields)
    live.merge_spend(make_df(spark, [revision], "ad_spend_revisions"))
    refreshed_days = live.refresh_report()

    assert refreshed_days == [date(2026, 7, day) for day in (3, 4, 7)]
    replaced_partitions = {
        path.parent.name for path in files_before - set(tmp_path.rglob("part-*"))
    }
    assert replaced_partitions == {f"date_day={day}" for day in refreshed_days}
    assert live.sessions.changes(since=0).select("session_key").collect() == [("b-2",)]
    assert live.refresh_report() == []


def test_day_filter_is_pushed_down_to_file_scans(spark, tmp_path):
    live = loaded(spark, tmp_path, make_small_shop())
    live.merge_events(
        make_df(spark, [event("b", 2, "07-04 11:00", "purchase", "Email", 40.0)])
    )
    filtered_df = live.events.read().where("utc_day = '2026-07-04'")
    assert physical_plan(filtered_df).count("EqualTo(utc_day") == 2
    assert sorted(filtered_df.select("channel").collect()) == [("Email",), ("Social",)]


def test_event_and_session_snapshots_are_never_fully_shuffled(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables, original_write, plans = make_edge_case_shop(), DataFrameWriter.parquet, []
    live = loaded(session, tmp_path, tables)
    live.refresh_sessions()

    def spy_write(writer, *args):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    for batch_index in (0, 1):
        live.merge_events(make_df(session, tables["late_web_events"][batch_index::2]))
        live.refresh_sessions()
    plans += [physical_plan(table.read()) for table in (live.events, live.sessions)]

    # A plan lists each node before its first child, so a snapshot's first consumer precedes it.
    nodes = re.findall(
        r"Exchange|ShuffledHashJoin \[_cluster|/snapshot-", "".join(plans)
    )
    consumers = [previous for previous, node in pairwise(nodes) if node == "/snapshot-"]
    assert len(consumers) >= 8 and "Exchange" not in consumers


def test_merge_on_read_does_not_shuffle_large_change_sets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "FOLDERS_PER_MERGE", 2)
    session = without_broadcasts(spark)

    def make_changes(start, end, note, change_type="inserted"):
        exprs = (
            "0 AS day",
            f"concat('{note}', id) AS note",
            f"'{change_type}' AS change_type",
        )
        return session.range(start, end).selectExpr("id", *exprs)

    table = keyed.KeyedTable(
        session, str(tmp_path), ["id"], "day", cluster=["id DIV 10"]
    )
    table.write_snapshot(make_changes(0, 2, "first").drop("change_type"))
    table.write_changes(make_changes(2, 100_002, "second"), 1)
    table.write_changes(make_changes(1, 4, "third", "updated"), 2)
    table.write_changes(make_changes(3, 100_001, "gone", "deleted"), 3)
    table.write_changes(make_changes(5, 6, "back"), 4)
    assert "note" not in shuffled_columns(table.read())

    table.write_changes(
        make_changes(2, 3, "fifth", "updated"), 5, expected_rows=100_000
    )
    assert "note" not in shuffled_columns(table.read())
    notes = sorted(row.note for row in table.read().collect())
    assert notes == ["back5", "fifth2", "first0", "second100001", "third1"]


def test_bucketed_and_unbucketed_batches_match_rebuild(
    spark, odd_dir, tmp_path, monkeypatch
):
    session = without_broadcasts(spark)
    tables = make_edge_case_shop()
    live = LiveWarehouse(session, str(tmp_path))
    events = tables["late_web_events"] + tables["raw_web_events"]
    for batch_index, buckets, min_rows in (
        (0, 2, 1),
        (1, 3, 1),
        (2, 2, 10**9),
        (3, 2, 1),
        (1, 2, 1),
    ):
        session.conf.set("spark.sql.shuffle.partitions", buckets)
        monkeypatch.setattr(keyed, "ROWS_WORTH_BUCKETS", min_rows)
        live.merge_events(make_df(session, events[batch_index::4]))
        live.refresh_sessions()
    live.restate_credit()

    assert live.events.changes(since=3).isEmpty()
    stored_df = live.events.read().drop("utc_day")
    assert_same_rows(
        stored_df, run_sql(build_standalone_sql("merge_late_events"), odd_dir)
    )
    assert_same_rows(
        live.credit.read(),
        run_sql(build_standalone_sql("rebuilt_attribution_credit"), odd_dir),
    )


def test_session_hour_lookup_does_not_shuffle_stored_events(spark, tmp_path):
    matching = [event("a", 1, "07-03 10:00"), event("a", 1, "07-03 10:05", "purchase")]
    unrelated = [event("a", 1, "07-03 12:00"), event("b", 1, "07-03 10:00")]
    live = loaded(
        without_broadcasts(spark), tmp_path, {"raw_web_events": matching + unrelated}
    )
    cluster_df = live.events.in_clusters_of(
        live.events.read().where("event_name = 'purchase'")
    )

    assert "page_location" not in shuffled_columns(cluster_df)
    timestamps = sorted(row.event_timestamp for row in cluster_df.collect())
    assert timestamps == [row["event_timestamp"] for row in matching]


def test_upsert_shuffles_only_incoming_rows_with_existing_keys(spark, monkeypatch):
    schema = "id BIGINT, amount BIGINT"
    stored_df = create_local_dataframe(
        spark, [(None, 5), (1, 5), (2, 5), (3, 5)], schema
    )
    incoming_df = create_local_dataframe(
        spark, [(None, 4), (1, 4), (2, 5), (3, None), (4, 9)], schema
    )
    expected = [
        (4, 9, "inserted", None),
        *[(key, 4, "updated", (key, 5)) for key in (None, 1)],
    ]

    changes_df = compute_upsert_changes(stored_df, incoming_df, ["id"])
    nodes = re.findall(
        r"Exchange hashpartitioning|LeftSemi|LeftAnti", physical_plan(changes_df)
    )
    assert nodes == ["Exchange hashpartitioning", "LeftSemi", "LeftAnti"]
    assert Counter(changes_df.collect()) == Counter(expected)

    monkeypatch.setattr("touchledger.operators.changes.BROADCAST_KEYS", 3)
    changes_df = compute_upsert_changes(stored_df, incoming_df, ["id"])
    assert "Broadcast" not in physical_plan(changes_df)
    assert Counter(changes_df.collect()) == Counter(expected)


def test_large_batch_is_shuffled_once_into_buckets_sized_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_WORTH_BUCKETS", 10)
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 2)
    original_write, plans = keyed.write_buckets, []

    def spy_write(df, *args):
        plans.append(physical_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(keyed, "write_buckets", spy_write)
    events = [event(f"u{i}", i, "07-03 10:00") for i in range(30)]
    live = loaded(spark, tmp_path, {"raw_web_events": events[:20] + events[:3]})
    live.merge_events(make_df(spark, events[10:]))

    # The last branch of a merge plan inserts the incoming rows that match no stored key.
    initial_load_plan = plans[0]
    insert_plan = plans[1].rpartition("inserted AS change_type")[2]
    for plan in (initial_load_plan, insert_plan):
        shuffles = re.findall(r"Exchange hashpartitioning\((\w+).*, (\d+)\)", plan)
        assert shuffles == [("_cluster", "16")]
    assert sorted(row.ga_session_id for row in live.events.read().collect()) == [
        *range(30)
    ]


def test_heavily_duplicated_events_are_deduplicated_before_bucketing(
    splitting_spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_WORTH_BUCKETS", 1)
    original_arrange = keyed.KeyedTable.arrange
    row_counts = []

    def spy_arrange(table, df, expected_rows):
        row_counts.append(df.count())
        return original_arrange(table, df, expected_rows)

    monkeypatch.setattr(keyed.KeyedTable, "arrange", spy_arrange)
    events, late_events = (
        make_edge_case_shop()[name] for name in ("raw_web_events", "late_web_events")
    )
    live = loaded(
        splitting_spark, tmp_path, {"raw_web_events": events + events[:1] * 5000}
    )
    live.merge_events(make_df(splitting_spark, late_events))

    assert row_counts[0] <= len(events)
    stored_df = live.events.read().drop("utc_day")
    assert_same_rows(
        stored_df, run_sql(build_standalone_sql("merge_late_events"), odd_dir)
    )


def test_refresh_updates_channels_and_days_when_each_write_fails_once(
    spark, tmp_path, monkeypatch
):
    initial_events = [
        event("a", 1, "07-03 10:00", "purchase", "Email", 5.0),
        event("b", 1, "07-05 00:01", "purchase", "Podcast", 7.0),
    ]
    late_events = [
        event("b", 1, "07-04 23:59", channel="Social"),
        event("a", 0, "07-01 08:00"),
    ]
    loaded(
        spark, tmp_path / "live", {"raw_web_events": initial_events}
    ).refresh_report()

    original_create_text = files.create_text
    failed_paths = set()

    def fail_once_per_path(session, path, text):
        if path not in failed_paths:
            failed_paths.add(path)
            raise OSError("the machine is gone")
        original_create_text(session, path, text)

    def run_with_retries(step):
        for _ in range(10):
            try:
                return step(LiveWarehouse(spark, str(tmp_path / "live")))
            except OSError:
                continue
        pytest.fail("the refresh makes no progress")

    monkeypatch.setattr(files, "create_text", fail_once_per_path)
    run_with_retries(lambda live: live.merge_events(make_df(spark, late_events)))
    run_with_retries(LiveWarehouse.refresh_report)

    assert {Path(path).parent.name for path in failed_paths} >= {
        "clean_events",
        "daily_credit",
    }
    all_events_dir = write_shop(
        tmp_path / "all", raw_web_events=initial_events + late_events
    )
    report_df = run_with_retries(lambda live: live.report.read())
    assert_same_rows(
        report_df,
        run_sql(build_standalone_sql("marketing_performance"), all_events_dir),
    )
