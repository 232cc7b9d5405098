"""Streaming jobs match batch results despite out-of-order rows, restarts and replayed batches."""

import json
import os
import random
import time

import pytest

from tests.comparing import assert_same_rows, index_by_key, to_records, run_sql
from tests.shop import event, make_df, make_edge_case_shop, write_file
from touchledger.operators.cleaning import EVENT_KEY
from touchledger.queries import build_standalone_sql
from touchledger.streaming import feeds, health, ingest, live


def delete_last_commit(target):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = target.glob("_progress/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        path.unlink()


def run_stream_job(spark, job, tmp_path) -> str:
    source = tmp_path / "inbox"
    target = tmp_path / "target"
    events = make_edge_case_shop()["raw_web_events"]
    random.Random(1).shuffle(events)

    def run():
        stream = feeds.event_stream(spark, str(source), files_per_batch=1)
        job(stream, str(target)).awaitTermination()

    for batch_index in (0, 1):
        write_file(source / f"{batch_index}.parquet", events[batch_index::3])
    run()
    delete_last_commit(target)
    write_file(source / "2.parquet", events[2::3])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(source / "2.parquet", (one_year_ago, one_year_ago))
    run()
    return str(target)


def test_clean_events_keeps_one_input_row_per_key(spark, odd_dir, tmp_path):
    target = run_stream_job(spark, ingest.append_clean_events, tmp_path)
    streamed = index_by_key(ingest.read_clean_events(spark, target), *EVENT_KEY)
    batch = run_sql(build_standalone_sql("clean_events"), odd_dir)
    input_rows = to_records(
        run_sql(build_standalone_sql("flat_events"), odd_dir).select(batch.column_names)
    )
    assert streamed.keys() == index_by_key(batch, *EVENT_KEY).keys()
    assert all(row in input_rows for row in streamed.values())


@pytest.mark.parametrize(
    ("job", "read", "expected"),
    [
        (live.maintain_sessions, live.read_sessions, "session_rollup"),
        (live.maintain_attribution, live.read_attribution, "revenue_by_touch_day"),
    ],
)
def test_live_table_matches_batch_result(spark, odd_dir, tmp_path, job, read, expected):
    assert_same_rows(
        read(spark, run_stream_job(spark, job, tmp_path)),
        run_sql(build_standalone_sql(expected), odd_dir),
    )


def test_tracking_health_counts_every_row_once(spark, tmp_path):
    target = run_stream_job(spark, health.maintain_tracking_health, tmp_path)
    hourly_df = health.read_tracking_health(spark, target)
    events = make_edge_case_shop()["raw_web_events"]
    assert_same_rows(hourly_df, health.hourly_tracking_health(make_df(spark, events)))
    anonymous_count = sum(not row["user_pseudo_id"] for row in events)
    assert hourly_df.groupBy().sum("received", "without_user").first() == (
        len(events),
        anonymous_count,
    )


def test_spend_vs_revenue_handles_early_spend_and_drops_stale_channel_rows(
    spark, tmp_path
):
    events_dir = tmp_path / "events"
    spend_dir = tmp_path / "spend"
    target = str(tmp_path / "target")
    events_dir.mkdir()

    def run_and_collect():
        streams = feeds.event_stream(spark, str(events_dir)), feeds.spend_stream(
            spark, str(spend_dir)
        )
        live.maintain_spend_vs_revenue(*streams, target).awaitTermination()
        result_df = live.read_spend_vs_revenue(spark, target)
        return sorted(
            result_df.select("channel", "spend", "purchase_revenue_usd").collect()
        )

    spend_row = {"event_date": "20260703", "channel": "social", "spend": 4.0}
    write_file(spend_dir / "0.parquet", [spend_row, spend_row], "raw_ad_spend")
    assert run_and_collect() == [("Social", 4.0, 0.0)]
    write_file(
        events_dir / "0.parquet",
        [event("u", 1, "07-03 10:05", "purchase", "Direct", 9.0)],
    )
    assert run_and_collect() == [("Direct", None, 9.0), ("Social", 4.0, 0.0)]
    write_file(
        events_dir / "1.parquet", [event("u", 1, "07-03 10:00", channel="Social")]
    )
    assert run_and_collect() == [("Social", 4.0, 9.0)]


def test_each_uploaded_file_is_ingested_exactly_once(spark, tmp_path):
    source = tmp_path / "inbox"
    target = tmp_path / "target"
    (source / "file_name=large.jsonl").mkdir(parents=True)
    row = event("u", 1, "07-03 10:00")
    line = json.dumps(row)
    timestamp = row["event_timestamp"]

    def run():
        lines = feeds.line_stream(spark, str(source))
        ingest.ingest_event_files(lines, str(target)).awaitTermination()

    # The malformed lines are synthetic test data.
    overflow_line = line.replace(
        '"purchase_revenue": null', '"purchase_revenue": 1e999'
    )
    malformed = [
        "cut off {",
        line + '],"x":[1',
        line + '],"closed":true} junk',
        '],"events":[' + line,
    ]
    (source / "small.jsonl").write_text("\n".join([*malformed, overflow_line, " "]))
    (source / "file_name=large.jsonl" / "part1").write_text(f"{line}\n{line}\n")
    run()
    delete_last_commit(target)
    (source / "file_name=large.jsonl" / "part2").write_text(f"{line}\n{line[:20]}\n")
    run()
    assert sorted(ingest.summarize_ingested_files(spark, str(target)).collect()) == [
        ("large.jsonl", 3, 1, timestamp, timestamp),
        ("small.jsonl", 0, 5, None, None),
    ]
