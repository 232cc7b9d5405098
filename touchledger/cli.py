"""Command-line interface. Commands that validate data exit with status 1 if a check fails."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import metrics
from touchledger.plans import build, catalog, channels, erasure, suite
from touchledger.plans.live import LiveWarehouse
from touchledger.plans.models import MODELS
from touchledger.queries import get_all_queries
from touchledger.session import create_session
from touchledger.sources.tables import Warehouse
from touchledger.streaming import feeds, health, ingest, live
from touchledger.vocabulary import DEFAULT_CHANNEL_TYPES, ChannelTypes

# Streaming job name -> (one reader per input directory, function that starts the query).
STREAMS = {
    "ingest": ([feeds.line_stream], ingest.ingest_event_files),
    "clean-events": ([feeds.event_stream], ingest.append_clean_events),
    "sessions": ([feeds.event_stream], live.maintain_sessions),
    "attribution": ([feeds.event_stream], live.maintain_attribution),
    "spend-vs-revenue": (
        [feeds.event_stream, feeds.spend_stream],
        live.maintain_spend_vs_revenue,
    ),
    "tracking-health": ([feeds.event_stream], health.maintain_tracking_health),
}
BUILD_FLAGS = {
    "gated": "check each model first, and skip what rests on a failed one",
    "screened": "quarantine staging rows that break a rule and go on with the rest",
    "resume": "keep the tables that an earlier attempt finished",
    "by_day": "store session and credit tables in one folder per day",
}


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


def _parse_channel_types(args: argparse.Namespace) -> ChannelTypes:
    overrides = (entry.rpartition("=") for entry in args.channel)
    return {
        **DEFAULT_CHANNEL_TYPES,
        **{channel: type_name for channel, _, type_name in overrides},
    }


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    options = {name: getattr(args, name) for name in ("select", *BUILD_FLAGS)}
    options["channel_types"] = _parse_channel_types(args)
    if args.command == "load":
        result = build.build_from_files(
            spark, args.events, args.spend, args.target, **options
        )
    else:
        result = build.build_warehouse(spark, args.source, args.target, **options)
    _write_or_show(result.summary(), args)
    return result.succeeded


def _publish(spark: SparkSession, args: argparse.Namespace) -> bool:
    catalog.publish(
        spark, args.source_database, args.target_database, _parse_channel_types(args)
    )
    _write_or_show(catalog.profile_published_columns(spark, args.target_database), args)
    return True


def _remap(spark: SparkSession, args: argparse.Namespace) -> bool:
    dimension, _ = channels.apply_channel_types(
        Warehouse(spark, args.target), _parse_channel_types(args)
    )
    _write_or_show(dimension, args)
    return True


def _erase(spark: SparkSession, args: argparse.Namespace) -> bool:
    options = {"screened": args.screened, "by_day": args.by_day}
    options["channel_types"] = _parse_channel_types(args)
    erasure.copy_sources(spark, args.source, args.target)
    result = erasure.erase_deleted_customers(spark, args.source, args.target, **options)
    _write_or_show(result.summary(), args)
    return True


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    result = suite.run_checks(
        build.open_warehouse(spark, args.source, args.target), args.select
    )
    _write_or_show(result.to_frame(spark).orderBy("passed", "model"), args)
    return result.passed


def _metrics(spark: SparkSession, args: argparse.Namespace) -> bool:
    report = (
        Warehouse(spark, args.target)
        .table("marketing_performance")
        .read()
        .where(args.where)
    )
    result = metrics.query_metrics(report, args.metrics, args.group_by)
    _write_or_show(result.orderBy(*result.columns), args)
    return True


def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    build.open_warehouse(spark, args.source, args.target)
    _write_or_show(spark.sql(args.statement), args)
    return True


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    warehouse = LiveWarehouse(spark, args.target, _parse_channel_types(args))
    for path in args.events:
        warehouse.merge_events(spark.read.parquet(path))
    for path in args.spend:
        warehouse.merge_spend(spark.read.parquet(path))
    if args.credit:
        warehouse.restate_credit()
    print(f"Wrote {len(warehouse.refresh_report())} days of the report.")
    if args.compact:
        warehouse.compact()
    return True


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    readers, start_query = STREAMS[args.job]
    if len(args.inbox) != len(readers):
        raise ValueError(f"The job {args.job} reads {len(readers)} inbox folder(s).")
    streams = [
        read(spark, path, args.files_per_batch)
        for read, path in zip(readers, args.inbox)
    ]
    start_query(*streams, args.target, args.every).awaitTermination()
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    query = get_all_queries()[args.name]
    if args.target and "target_dir" not in inspect.signature(query).parameters:
        raise ValueError(
            f"The query {args.name} keeps no tables. Use --out for its result."
        )
    _write_or_show(
        query(spark, args.source, **{"target_dir": args.target} if args.target else {}),
        args,
    )
    return True


def _format_catalogue() -> str:
    queries = [
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in get_all_queries().items()
    ]
    sections = {
        "Models": MODELS,
        "Metrics": [
            f"{name}: {text}" for name, text in metrics.METRIC_DESCRIPTIONS.items()
        ],
        "Groupings": metrics.GROUPINGS,
        "Queries": queries,
    }
    return "\n\n".join(
        "\n  ".join([title, *names]) for title, names in sections.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="list the models, metrics, groupings and queries"
    )

    def add_command(
        name: str, handler, summary: str, *positionals: str, has_result: bool = True
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        if has_result:
            subparser.add_argument(
                "--out", help="write the whole result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=100, help="rows to print without --out"
            )
        return subparser

    build_parsers = (
        add_command(
            "build", _build, "build the models from raw tables", "source", "target"
        ),
        add_command(
            "load",
            _build,
            "build them from uploaded files",
            "events",
            "spend",
            "target",
        ),
    )
    check_parser = add_command(
        "check", _check, "run the data checks on built models", "source", "target"
    )
    for subparser in (*build_parsers, check_parser):
        subparser.add_argument(
            "--select", nargs="+", choices=MODELS, default=[*MODELS], metavar="MODEL"
        )
    for subparser in build_parsers:
        for name, summary in BUILD_FLAGS.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", action="store_true", help=summary
            )

    metrics_parser = add_command(
        "metrics", _metrics, "answer a metric request from the report", "target"
    )
    metrics_parser.add_argument(
        "--metrics", type=lambda text: text.split(","), default=metrics.METRICS
    )
    metrics_parser.add_argument(
        "--group-by", type=lambda text: text.split(","), default=()
    )
    metrics_parser.add_argument(
        "--where", default="true", help="a SQL condition on the report's rows"
    )

    add_command(
        "sql",
        _sql,
        "run Spark SQL on the built models",
        "source",
        "target",
        "statement",
    )

    refresh_parser = add_command(
        "refresh", _refresh, "merge deliveries", "target", has_result=False
    )
    refresh_parser.add_argument(
        "--events", nargs="+", default=(), help="Parquet files of raw events"
    )
    refresh_parser.add_argument(
        "--spend", nargs="+", default=(), help="those of spend or its revisions"
    )
    refresh_parser.add_argument(
        "--credit", action="store_true", help="also restate the credit rows"
    )
    refresh_parser.add_argument(
        "--compact", action="store_true", help="fold changes into snapshots"
    )

    databases = ("source_database", "target_database")
    publish_parser = add_command(
        "publish", _publish, "build from and into catalog tables", *databases
    )
    remap_parser = add_command(
        "remap", _remap, "classify the channels of built models anew", "target"
    )
    erase_parser = add_command(
        "erase", _erase, "remove deleted customers' devices", "source", "target"
    )
    for flag in ("--screened", "--by-day"):
        erase_parser.add_argument(
            flag, action="store_true", help="as the models were built"
        )
    for subparser in (
        *build_parsers,
        refresh_parser,
        publish_parser,
        remap_parser,
        erase_parser,
    ):
        subparser.add_argument(
            "--channel", action="append", default=[], metavar="NAME=Paid|Unpaid"
        )

    stream_parser = add_command(
        "stream", _stream, "run a streaming job", has_result=False
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "inbox", nargs="+", help="the folder of events, then that of spend"
    )
    stream_parser.add_argument("target")
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    query_parser = add_command(
        "query", _query, "run a ready-made query on the raw tables"
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("source")
    query_parser.add_argument(
        "--target", help="keep the query's tables here, or use those that are"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_catalogue())
        return 0
    try:
        return (
            0
            if args.run(SparkSession.getActiveSession() or create_session(), args)
            else 1
        )
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
