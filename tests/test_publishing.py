"""Published tables: replacement, reads, catalog registration, channel mapping and data erasure."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests import shop
from tests.comparing import assert_same_rows, index_by_key, to_records, run_sql
from touchledger.plans import catalog, channels, erasure
from touchledger.plans.build import build_warehouse
from touchledger.plans.models import MODELS
from touchledger.queries import metrics, build_standalone_sql, quality, warehouse
from touchledger.sources import files
from touchledger.sources.tables import Table, Warehouse
from touchledger.vocabulary import DEFAULT_CHANNEL_TYPES


@pytest.fixture(scope="module")
def built_once(spark, small_dir, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("built")
    build_warehouse(spark, small_dir, str(target_dir))
    return target_dir


@pytest.fixture
def built(spark, built_once, tmp_path):
    return Warehouse(spark, str(shutil.copytree(built_once, tmp_path / "built")))


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('gone')) AS id")
        )
    assert table.read().count() == spark.read.parquet(table.path).count() == 3
    assert table.update(lambda df: df.where("id > 0")).count() == 2
    assert [path.name for path in tmp_path.iterdir()] == ["numbers.parquet"]


def test_recover_completes_replace_interrupted_while_moving_files(
    spark, tmp_path, monkeypatch
):
    table = Warehouse(spark, str(tmp_path)).table("numbers")
    original_move = files.move
    table.replace(spark.range(3))

    def fail_after_first_move(*args):
        original_move(*args)
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_after_first_move)
        table.replace(spark.range(0, 9, 1, 3), origin="second")
    assert not table.is_complete()
    table.recover()
    assert table.is_built_from("second") and table.read().count() == 9


def test_metrics_query_reads_stored_report_without_raw_tables(spark, small_dir, built):
    metrics_df = metrics.metrics_query(spark, "/no/such/folder", target_dir=built.root)
    assert_same_rows(
        metrics_df, run_sql(build_standalone_sql("metrics_query"), small_dir)
    )


def test_describe_metrics_reports_definitions_and_coverage(spark, small_dir, built):
    metrics_df = metrics.describe_metrics(spark, small_dir, built.root)
    assert metrics_df.select("description").distinct().count() == 18
    by_metric = {
        row[0]: row[1:]
        for row in metrics_df.drop("description", "first_date").collect()
    }
    july_4, july_7 = (shop.to_utc_datetime(f"07-0{day} 00:00").date() for day in (4, 7))
    assert by_metric["total_spend"] == ("simple", "spend", None, None, None, 3, july_7)
    assert by_metric["total_purchase_revenue"][4:] == ("purchase", 25, july_7)
    expected_ratio = (
        "ratio",
        None,
        "linear_revenue",
        "total_spend",
        "touch",
        2,
        july_4,
    )
    assert by_metric["roas_linear"] == expected_ratio


def test_check_suite_detects_missing_row_in_stored_report(spark, small_dir, built):
    drop_condition = "channel_name = 'Email' AND date_day = '2026-07-03'"
    built.table("marketing_performance").update(
        lambda df: df.where(f"NOT ({drop_condition})")
    )
    failed_checks_df = quality.check_suite(spark, small_dir, built.root).where(
        "NOT passed"
    )
    assert [row.check_type for row in failed_checks_df.collect()] == [
        "check_report_row_count"
    ]


def test_report_build_does_not_materialize_credit_table(spark, small_dir, tmp_path):
    build_warehouse(spark, small_dir, str(tmp_path), select=["marketing_performance"])
    assert not list(tmp_path.glob("*credit*"))


def test_channel_mapping_gives_same_tables_during_and_after_build(
    spark, small_dir, built
):
    mapping = {"Audio Ads": "Paid", "Email": "Paid", "direct": "Paid"}
    rebuilt = build_warehouse(spark, small_dir, channel_types=mapping).tables
    types = dict(
        rebuilt["dim_channel"].select("channel_name", "channel_type").collect()
    )
    assert (types["Email"], types["Direct"], len(types)) == ("Paid", "Unmapped", 5)
    for name, df in zip(
        channels.CHANNEL_TYPE_MODELS, channels.apply_channel_types(built, mapping)
    ):
        assert_same_rows(df, rebuilt[name])

    restored = channels.apply_channel_types(built, DEFAULT_CHANNEL_TYPES)
    for name, df in zip(channels.CHANNEL_TYPE_MODELS, restored):
        assert_same_rows(df, run_sql(build_standalone_sql(name), small_dir))
    with pytest.raises(ValueError, match="must be Paid or Unpaid"):
        channels.apply_channel_types(built, {"Email": "Free"})


def test_models_are_built_from_and_published_to_catalog(
    spark, small_dir, odd_dir, tmp_path
):
    databases = ("shop_raw", "shop_models")
    warehouse.publish_catalog(spark, small_dir, str(tmp_path), *databases)
    spark.range(2).write.saveAsTable("shop_models.unrelated")
    catalog.register_sources(spark, odd_dir, "shop_raw")
    catalog.publish(spark, *databases)

    other_session = spark.newSession()
    profiles = index_by_key(
        catalog.profile_published_columns(other_session, "shop_models"),
        "model",
        "column_name",
    )
    for name in MODELS:
        expected = run_sql(build_standalone_sql(name), odd_dir)
        assert_same_rows(other_session.table(f"shop_models.{name}"), expected)
        for position, column in enumerate(expected.column_names, 1):
            row = profiles[name, column]
            assert (row["column_position"], row["row_count"]) == (
                position,
                len(expected),
            )
            assert row["null_count"] == expected[column].null_count
            assert (row["stored_as"] == "view") == name.startswith("clean_")
    assert other_session.table("shop_models.unrelated").count() == 2

    spark.range(2).write.saveAsTable("shop_models.raw_web_events")
    with pytest.raises(ValueError, match="managed table"):
        catalog.register_sources(spark, small_dir, "shop_models")


def test_resumed_erasure_matches_rebuild_from_retained_data(
    spark, tmp_path, monkeypatch
):
    tables = shop.make_small_shop()
    target = str(tmp_path / "built")
    tables["raw_web_events"].append(shop.event("a", None, "07-03 09:00"))
    pairs = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (1, ""), (2, None)]
    links = [
        {"customer_id": customer, "user_pseudo_id": user} for customer, user in pairs
    ]
    crm = {"crm_device_links": links, "crm_customers": [{"customer_id": 2}]}
    source = shop.write_shop(tmp_path / "raw", **tables, **crm)
    source_contents = {path: path.read_bytes() for path in Path(source).iterdir()}
    original_replace = Table.replace

    def fail_on_fact_sessions_rewrite(table, *args, **kwargs):
        if table.path.endswith("/fact_sessions.parquet") and table.is_complete():
            raise OSError("the machine is gone")
        return original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", fail_on_fact_sessions_rewrite)
        warehouse.erase_deleted_customers(spark, source, target)
    result = erasure.erase_deleted_customers(spark, source, target)

    retained_events = [
        row for row in tables.pop("raw_web_events") if row["user_pseudo_id"] != "a"
    ]
    retained_dir = shop.write_shop(
        tmp_path / "remains", raw_web_events=retained_events, **tables
    )
    for name in MODELS:
        assert_same_rows(
            result.tables[name], run_sql(build_standalone_sql(name), retained_dir)
        )
    stored_rows = [
        row
        for path in Path(target).rglob("part-*")
        for row in to_records(pq.read_table(path))
    ]
    assert {row.get("user_pseudo_id") for row in stored_rows} == {None, "", "b", "c"}
    assert {row.get("customer_id") for row in stored_rows} == {None, 2}
    assert source_contents == {
        path: path.read_bytes() for path in Path(source).iterdir()
    }

    summary_df = warehouse.erase_deleted_customers(spark, source)
    stats_by_table = {row[0]: row[1:] for row in summary_df.collect()}
    assert len(stats_by_table) == 14 and stats_by_table["session_rollup"] == (
        7,
        3,
        220.0,
        60.0,
    )
    assert stats_by_table["raw_web_events"] == (11, 4, None, None)
    assert stats_by_table["crm_device_links"] == (6, 2, None, None)
