"""Command line: run one job over a data folder and write its result as Parquet.

    python -m metercraft list
    python -m metercraft run backfill_bill --data /data/metering --out /out/bill
    python -m metercraft serve --source '/landing/*' --catalog /data/event_catalog.parquet --out /metering --every "2 minutes"

``serve`` keeps the archive, ledger and export tables current from a folder of
message files. Started again on the same output folder, it goes on where it stopped.
The session is built with ``spark-submit``'s settings (or local defaults) and
the cluster's ``spark.checkpoint.dir`` is used for jobs that keep state.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from metercraft.config import BillingSettings
from metercraft.plans import bills, ingest, lateness, ledger, rates, stages, streams, usage
from metercraft.session import use_utc, with_cluster_settings
from metercraft.sources.tables import CATALOG_SCHEMA
from metercraft.streaming.jobs import StreamPaths
from metercraft.streaming.service import metering_service
from metercraft.streaming.source import read_text_stream

MODULES = (bills, ingest, lateness, ledger, rates, stages, streams, usage)


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def serve(args: argparse.Namespace) -> None:
    builder = SparkSession.builder.appName("metercraft-service")
    spark = (with_cluster_settings(builder) if args.cluster else builder).getOrCreate()
    use_utc(spark)
    metering_service(
        spark,
        read_text_stream(spark, args.source, args.text) if args.text else args.source,
        spark.read.schema(CATALOG_SCHEMA).parquet(args.catalog),
        StreamPaths(f"{args.out}/tables", args.checkpoints or f"{args.out}/checkpoints"),
        BillingSettings(table_prefix=args.prefix),
        trigger={"processingTime": args.every} if args.every else None,
        with_ids=not args.text,
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="metercraft")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", required=True, help="output folder (Parquet), must not exist")
    service = sub.add_parser("serve", help="run the metering service on a message folder")
    service.add_argument("--source", required=True, help="folder or glob that message files are added to")
    service.add_argument("--catalog", required=True, help="the event catalog (Parquet)")
    service.add_argument("--out", required=True, help="shared folder for the service's tables")
    service.add_argument("--checkpoints", help="folder for the stream's checkpoint (default: below --out)")
    service.add_argument("--prefix", default=BillingSettings().table_prefix, help="prefix of the table names")
    service.add_argument("--text", metavar="ATTRIBUTE", help="the files hold texts without ids (JSON); their time, in epoch milliseconds, is in this attribute")
    service.add_argument("--every", help='time between micro-batches, e.g. "2 minutes"; without it, read what is there and stop')
    service.add_argument("--cluster", action="store_true", help="apply the settings for full-scale runs")
    args = parser.parse_args(argv)
    if args.command == "serve":
        serve(args)
        return 0
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see `python -m metercraft list`")
    spark = SparkSession.builder.appName(f"metercraft-{args.job}").getOrCreate()
    available[args.job](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
