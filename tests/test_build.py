"""Tests for the full refresh: rebuilds, data quality gates and resuming after a failure."""

from collections import Counter
from pathlib import Path

import pytest

from tests import shop
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    physical_plan,
    to_records,
    run_sql,
)
from touchledger.operators.checks import Relationship, find_violations
from touchledger.plans import suite
from touchledger.plans.build import build_warehouse, open_warehouse
from touchledger.plans.models import MODELS, resolve_build_order
from touchledger.queries import build_standalone_sql, find_sql_files
from touchledger.queries.warehouse import gated_build
from touchledger.sources import scratch
from touchledger.sources.tables import Table, Warehouse


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def filter_models_by_outcome(build, **criterion) -> set[str]:
    ((attribute, value),) = criterion.items()
    return {
        name
        for name, outcome in build.outcomes.items()
        if getattr(outcome, attribute) == value
    }


def test_build_overwrites_all_existing_partitions(spark, odd_dir, small_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    build_warehouse(session, odd_dir, str(tmp_path), by_day=True)
    rebuilt = build_warehouse(session, small_dir, str(tmp_path), by_day=True)

    expected = run_sql(build_standalone_sql("build_warehouse"), small_dir)
    assert_same_rows(rebuilt.summary().select(expected.column_names), expected)
    assert (tmp_path / "fact_sessions.parquet" / "session_date=2026-07-03").is_dir()
    reopened = open_warehouse(spark.newSession(), small_dir, str(tmp_path))
    assert_same_rows(
        reopened["fact_sessions"],
        run_sql(build_standalone_sql("fact_sessions"), small_dir),
    )


def test_model_selection_includes_upstream_dependencies():
    names = [model.name for model in resolve_build_order(["attribution_credit"])]
    assert names == ["clean_events", "session_rollup", "attribution_credit"]
    with pytest.raises(ValueError, match="Unknown model 'orders'"):
        resolve_build_order(["orders"])


def test_failed_check_skips_only_downstream_models(spark, tmp_path):
    tables = shop.make_small_shop()
    tables["raw_web_events"].append(
        shop.event("d", 1, "07-04 09:00", channel="Podcast", geo=None)
    )
    source = shop.write_shop(tmp_path / "raw", **tables)
    target = tmp_path / "built"
    runs = index_by_key(gated_build(spark, source, str(target)), "run_name", "model")
    outcomes = {key: tuple(row.values())[2:] for key, row in runs.items()}

    expected_raw = {
        "clean_events": ("failed", 10, 2),
        "clean_ad_spend": ("passed", 6, 0),
        "channel_daily_spend": ("passed", 4, 0),
    }
    for name, row_count in zip(
        MODELS, [9, 6, 7, 4, 7, 28, 5, 5, 7, 4, 28, 25], strict=True
    ):
        assert outcomes["raw", name] == expected_raw.get(name, ("skipped", None, None))
        assert outcomes["screened", name] == ("passed", row_count, 0)
    assert [path.name for path in (target / "raw").iterdir()] == [
        "channel_daily_spend.parquet"
    ]
    quarantine = (
        Warehouse(spark, f"{target}/screened").table("clean_events_quarantine").read()
    )
    assert [(row.channel, len(row.reasons)) for row in quarantine.collect()] == [
        ("Podcast", 2)
    ]


def test_gated_build_matches_sql_checks_on_sample_data(spark, sample_dir, tmp_path):
    filters = {
        "clean_events": "event_name IN event_names AND channel IN channels "
        "AND ga_session_id NOTNULL AND country NOTNULL",
        "clean_ad_spend": "channel IN spend_channels",
    }
    for name, predicate in filters.items():
        model_sql = find_sql_files()[name].read_text()
        filtered_sql = f"SELECT m.* FROM ({model_sql}) m JOIN accepted_lists ON true WHERE {predicate}"
        (tmp_path / f"{name}.sql").write_text(filtered_sql)

    expected = {}
    for run, overrides in (("raw", []), ("screened", [tmp_path])):
        summary = index_by_key(
            run_sql(build_standalone_sql("build_warehouse", *overrides), sample_dir),
            "model",
        )
        checks = to_records(
            run_sql(build_standalone_sql("check_suite", *overrides), sample_dir)
        )
        failures = Counter(check["model"] for check in checks if not check["passed"])
        for name, model in MODELS.items():
            outcome = (
                "failed" if failures[name] else "passed",
                summary[name]["row_count"],
                failures[name],
            )
            dependencies = (*model.upstream, *model.gated_by)
            is_ready = all(expected[run, dep][0] == "passed" for dep in dependencies)
            expected[run, name] = outcome if is_ready else ("skipped", None, None)
    assert {
        row[:2]: row[2:] for row in gated_build(spark, sample_dir).collect()
    } == expected


def test_failed_reconciliation_fails_build(spark, tmp_path):
    simultaneous_events = [
        shop.event("u", 10, "07-03 10:00", "purchase", "Email", 8.0),
        shop.event("u", 9, "07-03 10:00", "page_view", "Social"),
    ]
    build = build_warehouse(
        spark, shop.write_shop(tmp_path, raw_web_events=simultaneous_events), gated=True
    )
    assert not build.succeeded
    assert filter_models_by_outcome(build, status="failed") == {"marketing_performance"}
    (failed_check,) = build.outcomes["marketing_performance"].checks.failed
    assert (failed_check.check_type, failed_check.failures) == ("check_last_touch", 2)


def test_gated_build_skips_report_when_credit_checks_fail(spark, small_dir):
    credit = build_warehouse(spark, small_dir).tables["attribution_credit"]
    duplicated_credit = {"attribution_credit": credit.union(credit)}
    build = build_warehouse(spark, small_dir, gated=True, given=duplicated_credit)
    assert filter_models_by_outcome(build, status="skipped") == {
        "fact_attribution_credit",
        "marketing_performance",
    }


def test_build_resumes_after_partial_write(spark, small_dir, tmp_path, monkeypatch):
    original_replace = Table.replace

    def fail_on_credit_write(table, df, *args, **options):
        if table.path.endswith("/attribution_credit.parquet"):
            df.limit(3).write.parquet(table.path)
            raise OSError("the machine is gone")
        return original_replace(table, df, *args, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", fail_on_credit_write)
        build_warehouse(spark, small_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).table("attribution_credit").read()
    partial_files = list_data_files(tmp_path / "attribution_credit.parquet")
    committed_files = list_data_files(tmp_path) - partial_files

    resumed = build_warehouse(spark.newSession(), small_dir, str(tmp_path), resume=True)
    incomplete_models = {"attribution_credit", "fact_attribution_credit"}
    assert filter_models_by_outcome(resumed, action="built") == {
        "clean_events",
        "clean_ad_spend",
        *incomplete_models,
    }
    assert committed_files <= list_data_files(
        tmp_path
    ) and not partial_files & list_data_files(tmp_path)
    expected = run_sql(build_standalone_sql("build_warehouse"), small_dir)
    assert_same_rows(resumed.summary().select(expected.column_names), expected)


def test_resume_rebuilds_stale_and_corrupt_tables(spark, tmp_path):
    source = shop.write_shop(tmp_path / "raw", **shop.make_small_shop())
    target = tmp_path / "built"
    selected_models = ["channel_daily_sessions", "channel_daily_spend"]
    build_warehouse(spark, source, str(target), select=selected_models)
    new_spend = [shop.spend("20260703", "Social", "k", 1.0)]
    shop.write_file(Path(source) / "raw_ad_spend.parquet", new_spend, "raw_ad_spend")
    list_data_files(target / "channel_daily_sessions.parquet").pop().unlink()

    resumed = build_warehouse(
        spark, source, str(target), select=selected_models, resume=True
    )
    assert filter_models_by_outcome(resumed, action="reused") == {"session_rollup"}
    assert [resumed.tables[name].count() for name in selected_models] == [7, 1]


def test_replace_days_rejects_unpartitioned_table(spark):
    table = Warehouse(spark).table("flat")
    df = spark.sql("SELECT 1 AS n, current_date() AS day")
    table.replace(df)
    with pytest.raises(ValueError, match="not stored by day"):
        table.replace_days(df, "day")


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        scoped_file, *_ = scratch.materialize(spark.range(3), "passing").inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in scoped_file
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert unscoped_df.count() == 3


def test_foreign_key_checks_share_one_table_scan(spark, small_dir):
    tables = build_warehouse(spark, small_dir).tables
    tables["fact_sessions"] = tables["fact_sessions"].where("session_key != 'b-1'")
    checks = suite.get_model_checks("fact_attribution_credit")
    violations = find_violations(
        tables, [check for check in checks if isinstance(check, Relationship)]
    )
    assert physical_plan(violations).count("fact_attribution_credit.parquet") == 1
    assert [row[2:] for row in violations.collect()] == [
        ("touch_session_key", "b-1", 3)
    ]
