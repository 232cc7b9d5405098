"""Tests for loading uploaded files. The malformed lines are synthetic test data."""

import json

from tests import shop
from tests.comparing import assert_same_rows, run_sql
from touchledger.plans.build import build_from_files
from touchledger.queries import build_standalone_sql
from touchledger.sources.tables import Warehouse
from touchledger.sources.uploads import SPEND_HEADER, load_event_files, load_spend_files

VALID_EVENT = '{"event_date":"20260703","event_timestamp":1,"event_name":"page_view"}'


def upload(upload_dir, **files) -> str:
    upload_dir.mkdir()
    for name, lines in files.items():
        (upload_dir / name).write_text("\n".join(lines), encoding="utf-8")
    return str(upload_dir)


def make_event_json(extra_fields: str) -> str:
    return f"{VALID_EVENT[:-1]},{extra_fields}}}"


def test_nested_events_round_trip_through_json(spark, tmp_path):
    events = shop.make_edge_case_shop()["raw_web_events"]
    upload_dir = upload(tmp_path / "in", all=map(json.dumps, events))
    warehouse = Warehouse(spark)
    for _ in range(2):
        loaded_df, rejected_df = load_event_files(upload_dir, warehouse)
    assert_same_rows(loaded_df.drop("file_name"), shop.make_df(spark, events))
    assert rejected_df.isEmpty()


def test_malformed_event_lines_are_rejected_with_raw_text(spark, tmp_path):
    valid_lines = [
        f" {VALID_EVENT} ",
        VALID_EVENT.replace('"20260703"', "20260703"),
        make_event_json('"consent":{"ads":true},"items":[null,{"price":3}],"geo":null'),
    ]
    malformed_lines = [
        VALID_EVENT[:-5],
        f"{VALID_EVENT} and more",
        f"{VALID_EVENT},{VALID_EVENT}",
        f"[{VALID_EVENT}]",
        VALID_EVENT + '],"x":[1',
        VALID_EVENT + '],"closed":true} junk',
        VALID_EVENT + ',"closed":true} junk',
        *[f'],"{field}":[{VALID_EVENT}' for field in ("events", "content")],
        make_event_json('"ecommerce":{"purchase_revenue":1e999}'),
        make_event_json('"items":[null,{"price":-1e999}]'),
        make_event_json(
            '"event_params":[{"key":"value","value":{"double_value":1e999}}]'
        ),
        VALID_EVENT.replace('"', "'"),
        VALID_EVENT.replace("20260703", "20261131"),
        VALID_EVENT.replace(":1,", ':"1",'),
        VALID_EVENT.replace('"page_view"', "null"),
        make_event_json('"device":"mobile"'),
        make_event_json('"event_params":[{"key":"k","value":{"int_value":1.5}}]'),
        make_event_json('"ecommerce":{"purchase_revenue":NaN}'),
        "null",
        "\t",
        "upload paused",
        "upload paused",
    ]
    upload_dir = upload(
        tmp_path / "in", mixed=["", *malformed_lines, "  ", *valid_lines]
    )
    loaded_df, rejected_df = load_event_files(upload_dir, Warehouse(spark))
    assert (
        loaded_df.select("event_date", "file_name").collect()
        == [("20260703", "mixed")] * 3
    )
    assert sorted(rejected_df.collect()) == sorted(
        ("mixed", line) for line in malformed_lines
    )


def test_spend_lines_are_loaded_uncleaned_or_rejected(spark, tmp_path):
    expected_by_line = {
        '20260703,web ,"""Big"", 冬",1,2,-0.5,usd': (
            "web ",
            '"Big", 冬',
            1,
            2,
            -0.5,
            "usd",
        ),
        '"20260703","","a\\",,"",1e2,': (None, "a\\", None, None, 100.0, None),
    }
    malformed_lines = [
        "20260703,Social,k,1,2,3",
        "20260703,Social,k,1,2,3,USD,",
        "20260231,Social,k,1,2,3,USD",
        ",Social,k,1,2,3,USD",
        *[f"20260703,Social,k,{count},2,3,USD" for count in ("n/a", "1.0", "9" * 20)],
        *[
            f"20260703,Social,k,1,2,{cost},USD"
            for cost in ('"12,50"', "NaN", "1e999", "3f")
        ],
    ]
    lines = [SPEND_HEADER, *expected_by_line, " ", SPEND_HEADER, *malformed_lines]
    loaded_df, rejected_df = load_spend_files(
        upload(tmp_path / "in", vendor=lines), Warehouse(spark)
    )
    assert [row[1:-1] for row in loaded_df.orderBy("spend").collect()] == list(
        expected_by_line.values()
    )
    assert sorted(line for _, line in rejected_df.collect()) == sorted(malformed_lines)


def test_report_from_files_matches_tables_despite_duplicate_uploads(
    spark, small_dir, tmp_path
):
    tables = shop.make_small_shop()
    event_lines = [*map(json.dumps, tables["raw_web_events"]), "cut off {"]
    spend_lines = [
        ",".join(map(str, row.values())).replace("None", "")
        for row in tables["raw_ad_spend"]
    ]
    upload_dirs = (
        upload(
            tmp_path / "events",
            first=event_lines[:4],
            second=event_lines[4:],
            again=event_lines,
        ),
        upload(
            tmp_path / "spend",
            once=[SPEND_HEADER, *spend_lines],
            again=[SPEND_HEADER, *spend_lines],
        ),
    )
    build = build_from_files(spark, *upload_dirs, str(tmp_path / "built"))
    expected = run_sql(build_standalone_sql("marketing_performance"), small_dir)
    assert_same_rows(build.tables["marketing_performance"], expected)

    def resume_build():
        resumed_build = build_from_files(
            spark, *upload_dirs, str(tmp_path / "built"), resume=True
        )
        return [
            resumed_build.outcomes[name].action
            for name in ("session_rollup", "channel_daily_spend")
        ]

    assert resume_build() == ["reused", "reused"]
    (tmp_path / "spend" / "later").write_text(spend_lines[0])
    assert resume_build() == ["reused", "built"]
