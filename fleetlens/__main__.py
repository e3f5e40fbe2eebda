"""Command line: list jobs, run a batch job, or start the streaming ingest.

    python -m fleetlens list
    python -m fleetlens run maintenance_candidates --data /data/telemetry --out /reports/maintenance
    python -m fleetlens ingest --servers broker:9092 --readings /lake/readings \\
        --alerts /lake/alerts --checkpoints /lake/checkpoints --windows /lake/windows \\
        --security security.protocol=SSL --security ssl.truststore.location=/etc/broker.jks
"""

from __future__ import annotations

import argparse
import inspect
from dataclasses import replace

from pyspark.sql import SparkSession

from fleetlens.plans import batch, streams
from fleetlens.settings import StreamSettings
from fleetlens.sources.topic import TopicSource
from fleetlens.streaming.jobs import PipelinePaths, await_all, start_pipeline


def jobs() -> dict:
    """Every job taking ``(spark, data_dir)``, by name."""
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over the tables below --data")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet (a new folder); otherwise print 20 rows")
    ingest = sub.add_parser("ingest", help="start the streaming ingest from Kafka")
    ingest.add_argument("--servers", required=True)
    ingest.add_argument("--topic", default="vehicle-telemetry")
    ingest.add_argument("--readings", required=True)
    ingest.add_argument("--alerts", required=True)
    ingest.add_argument("--checkpoints", required=True)
    ingest.add_argument("--backfill", action="store_true", help="process what is available, then stop")
    ingest.add_argument("--console", action="store_true", help="also print alerts")
    ingest.add_argument("--windows", help="also run the window analyses and store them, and readings from faulty clocks, below this folder")
    ingest.add_argument("--security", action="append", default=[], metavar="KEY=VALUE", help="a security setting of the broker connection, such as TLS")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    spark = SparkSession.builder.appName(f"fleetlens-{args.command}").getOrCreate()
    if args.command == "run":
        df = jobs()[args.job](spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(20, truncate=False)
    else:
        source = TopicSource(kind="kafka", servers=args.servers, topic=args.topic, security=dict(x.split("=", 1) for x in args.security))
        paths = PipelinePaths(args.readings, args.alerts, args.checkpoints)
        if args.windows:
            own = {"clock_faults": "clock_faults", "windows": "analyses", "decoded": "decoded"}
            paths = replace(paths, **{name: f"{args.windows}/{folder}" for name, folder in own.items()})
        analyses = streams.LIVE_ANALYSES if args.windows else None
        queries = start_pipeline(spark, source, paths, StreamSettings(backfill=args.backfill), console=args.console, analyses=analyses)
        await_all(queries)


if __name__ == "__main__":
    main()
