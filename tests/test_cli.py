"""End-to-end tests for the command-line interface."""

import re

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.shop import event, write_file
from touchledger.cli import main
from touchledger.queries import build_standalone_sql
from touchledger.streaming.health import read_tracking_health

METRICS_ARGS = "--metrics total_spend,roas_last_touch --group-by marketing_performance__channel_name"


def test_warehouse_commands_end_to_end(spark, small_dir, tmp_path, capsys):
    target = str(tmp_path / "built")
    metrics_path = str(tmp_path / "answer")
    assert main(["build", small_dir, target]) == 0
    assert "fact_attribution_credit" in capsys.readouterr().out
    assert main(["check", small_dir, target, "--select", "fact_ad_spend"]) == 0
    assert main(["metrics", target, *METRICS_ARGS.split(), "--out", metrics_path]) == 0
    assert_same_rows(
        spark.read.parquet(metrics_path),
        run_sql(build_standalone_sql("metrics_query"), small_dir),
    )
    buyers_sql = "SELECT array_sort(collect_set(user_pseudo_id)) FROM fact_sessions WHERE has_purchase"
    assert main(["sql", small_dir, target, buyers_sql]) == 0
    assert "[a, b, c]" in capsys.readouterr().out
    assert main(["remap", target, "--channel", "Email=Paid"]) == 0
    assert re.search(r"Email *\|Paid", capsys.readouterr().out)
    assert main(["erase", small_dir, target]) == 0
    with pytest.raises(SystemExit):
        main(["metrics", target, "--metrics", "profit"])
    assert "Unknown metric 'profit'" in capsys.readouterr().err


def test_failed_check_returns_nonzero_exit_code(spark, odd_dir, tmp_path):
    assert (
        main(["build", odd_dir, str(tmp_path), "--gated", "--select", "clean_ad_spend"])
        == 1
    )


def test_metrics_command_reads_refreshed_report(spark, small_dir, tmp_path, capsys):
    assert (
        main(
            [
                "refresh",
                str(tmp_path),
                "--events",
                f"{small_dir}/raw_web_events.parquet",
            ]
        )
        == 0
    )
    assert "Wrote 4 days" in capsys.readouterr().out
    main(
        [
            "metrics",
            str(tmp_path),
            "--metrics=linear_revenue",
            "--where=channel_type = 'Paid'",
        ]
    )
    assert "130.0" in capsys.readouterr().out


def test_stream_processes_available_input_files(spark, tmp_path):
    write_file(tmp_path / "inbox" / "0.parquet", [event("u", 1, "07-03 10:00")])
    assert (
        main(
            [
                "stream",
                "tracking-health",
                str(tmp_path / "inbox"),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert read_tracking_health(spark, str(tmp_path / "out")).first().received == 1


def test_queries_are_listed_and_run_by_name(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "suspect_spend_rows: The vendor rows" in capsys.readouterr().out
    assert main(["query", "suspect_spend_rows", small_dir]) == 0
    assert "k4" in capsys.readouterr().out
    assert main(["query", "session_rollup", small_dir, "--target", str(tmp_path)]) == 0
    assert spark.read.parquet(f"{tmp_path}/session_rollup.parquet").count() == 7
