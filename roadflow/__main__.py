"""Command line: run one job over a tables folder.

    python -m roadflow list
    python -m roadflow run range_report /data/telemetry --show 10
    python -m roadflow run range_report /data/telemetry --start "01/06/2024 00:00:00" --end "02/06/2024 00:00:00"
    python -m roadflow run link_stats /data/telemetry --output /data/reports/link_stats
    python -m roadflow ingest /data/stores /data/progress --broker broker:9092 --topic positions
    python -m roadflow ask /data/stores --start "01/06/2024 00:00:00" --end "02/06/2024 00:00:00"
    python -m roadflow publish /data/telemetry --broker broker:9092 --topic positions

A job's result is shown on the console or written as Parquet to a new folder.
The ingest runs until it is stopped, or with ``--available-now`` until it has caught up.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from roadflow.operators.ranges import range_report
from roadflow.plans import ingest, mobility, models, replay, reports
from roadflow.schemas import DEFAULT_TOPIC
from roadflow.sources.tables import scan_collection
from roadflow.sources.topic import kafka_options, stream_topic
from roadflow.streaming.consistent import is_consistent_store, open_output, start_consistent_ingest
from roadflow.streaming.pipeline import await_all, decoded_stream, run_ingest

_MODULES = (replay, reports, mobility, models, ingest)
_HELPERS = {"work_dir", "published_events", "over_topic", "last_versions", "state_partitions", "publish_ticks"}


def jobs() -> dict[str, object]:
    """Every job function of ``roadflow.plans`` by name."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return dict(sorted(out.items()))


def run_ingest_command(args: argparse.Namespace) -> None:
    spark = SparkSession.builder.appName("roadflow-ingest").getOrCreate()
    if args.one_pass:
        source = ("kafka", "earliest", None, kafka_options(args.broker, args.topic)) if args.broker else ("parquet", "earliest", ingest.FILES_PER_BATCH)
        events = decoded_stream(stream_topic(spark, args.landing, *source))
        trigger = ingest.AVAILABLE_NOW if args.available_now else None
        await_all([start_consistent_ingest(events, args.store, args.checkpoint, trigger)], bounded=args.available_now)
        return
    run_ingest(
        spark,
        args.landing,
        args.store,
        args.checkpoint,
        fmt="kafka" if args.broker else "parquet",
        options=kafka_options(args.broker, args.topic) if args.broker else None,
        trigger=ingest.AVAILABLE_NOW if args.available_now else None,
        console=args.console,
        state_partitions=ingest.state_partitions(spark),
    )


def ask_command(args: argparse.Namespace) -> None:
    """Answer the range questions from stores that an ingest wrote, of either kind."""
    spark = SparkSession.builder.appName("roadflow-ask").getOrCreate()
    opened = open_output if is_consistent_store(spark, args.store) else scan_collection
    range_report(opened(spark, args.store, "changelog"), opened(spark, args.store, "raw"), args.start, args.end).show(truncate=False)


def publish_command(args: argparse.Namespace) -> None:
    """Replay recorded trajectories as position messages, in the order of their ticks."""
    spark = SparkSession.builder.appName("roadflow-publish").getOrCreate()
    options = kafka_options(args.broker, args.topic) if args.broker else None
    replay.publish_ticks(spark, args.tables_dir, args.landing, "kafka" if args.broker else "parquet", args.topic, options=options)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--start", help="first moment of a range question, dd/MM/yyyy HH:mm:ss")
    run.add_argument("--end", help="last moment of a range question")
    out = run.add_mutually_exclusive_group()
    out.add_argument("--output", help="write the result as Parquet to this new folder")
    out.add_argument("--show", type=int, default=20, help="rows to show on the console")
    fill = sub.add_parser("ingest", help="fill the raw store and the statistics changelog from the topic")
    fill.add_argument("store", help="folder of both stores")
    fill.add_argument("checkpoint", help="folder of the job's progress")
    source = fill.add_mutually_exclusive_group(required=True)
    source.add_argument("--broker", help="Kafka bootstrap servers")
    source.add_argument("--landing", help="folder of a topic landed as Parquet")
    fill.add_argument("--topic", default=DEFAULT_TOPIC, help="topic on the broker")
    fill.add_argument("--available-now", action="store_true", help="stop once all records are read")
    fill.add_argument("--console", action="store_true", help="also print updated statistics")
    fill.add_argument("--one-pass", action="store_true", help="decode each record once, for stores that always agree")
    ask = sub.add_parser("ask", help="answer the range questions from ingested stores")
    ask.add_argument("store", help="folder of both stores")
    ask.add_argument("--start", required=True, help="first moment, dd/MM/yyyy HH:mm:ss")
    ask.add_argument("--end", required=True, help="last moment")
    send = sub.add_parser("publish", help="replay recorded trajectories as a topic")
    send.add_argument("tables_dir")
    target = send.add_mutually_exclusive_group(required=True)
    target.add_argument("--broker", help="Kafka bootstrap servers")
    target.add_argument("--landing", help="folder of a topic kept as Parquet")
    send.add_argument("--topic", default=DEFAULT_TOPIC, help="topic on the broker")
    args = parser.parse_args(argv)
    commands = {"ingest": run_ingest_command, "ask": ask_command, "publish": publish_command}
    if args.command in commands:
        commands[args.command](args)
        return 0

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m roadflow list'")
    bounds = {k: v for k, v in (("start", args.start), ("end", args.end)) if v}
    if bounds.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no time range")
    spark = SparkSession.builder.appName(f"roadflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir, **bounds)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
