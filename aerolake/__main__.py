"""Command-line entry point, for ``spark-submit`` or ``python -m aerolake``.

    python -m aerolake refresh --feed F --history H --airlines A --airports P --warehouse W [--export E]
    python -m aerolake daily   --history H --airlines A --airports P --cleaned C --warehouse W
    python -m aerolake live    --arrivals S --history H --airlines A --airports P --out O [--fact F]
    python -m aerolake report  NAME --tables T --out O [--format json|csv|parquet]

Paths may be on any file system Spark can reach.  ``live`` runs until it is
stopped, one micro-batch about every 10 seconds; its checkpoints live under
``--out`` so a restart continues where it stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from aerolake.operators import cleaning
from aerolake.plans import jobs, warehouse
from aerolake.sources import files, sinks
from aerolake.streaming import live


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="aerolake", description="Airline-operations warehouse jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="rebuild raw_flights, staging, marts; check; export")
    r.add_argument("--feed", required=True, help="feed JSON files (arrays, or JSON Lines with --json-lines)")
    r.add_argument("--json-lines", action="store_true")
    r.add_argument("--history", required=True, help="flight CSV files")
    r.add_argument("--airlines", required=True)
    r.add_argument("--airports", required=True)
    r.add_argument("--warehouse", required=True, help="folder of the stored tables")
    r.add_argument("--export", help="folder for the BI CSV exports")
    r.add_argument("--fail-on-check", action="store_true", help="fail when a not-null rule fails")
    r.add_argument("--partition-by-date", action="store_true", help="partition raw_flights by flight_date")

    d = sub.add_parser("daily", help="clean the day's flight CSV, rebuild marts, run the checks")
    d.add_argument("--history", required=True)
    d.add_argument("--airlines", required=True)
    d.add_argument("--airports", required=True)
    d.add_argument("--cleaned", required=True, help="Parquet output of the cleaned flights")
    d.add_argument("--warehouse", required=True)
    d.add_argument("--retries", type=int, default=2)

    s = sub.add_parser("live", help="ingest live arrivals and keep the marts current")
    s.add_argument("--arrivals", required=True, help="folder the arrival files land in")
    s.add_argument("--history", required=True, help="flight CSV history the live marts start from")
    s.add_argument("--airlines", required=True)
    s.add_argument("--airports", required=True)
    s.add_argument("--out", required=True, help="folder for live marts, history partials and checkpoints")
    s.add_argument("--fact", help="Parquet fact folder for the ingested arrivals (default: OUT/fact)")
    s.add_argument("--max-files-per-trigger", type=int, help="cap on new arrival files per micro-batch")

    q = sub.add_parser("report", help="run one report over a folder of Parquet tables and write it")
    q.add_argument("name", choices=REPORTS, help="the report to run")
    q.add_argument("--tables", required=True, help="folder holding flight_records, airlines, ... as <name>.parquet")
    q.add_argument("--out", required=True, help="output folder, replaced")
    q.add_argument("--format", choices=("json", "csv", "parquet"), default="json")
    return p


# Reports runnable from the command line: every job of aerolake.plans.jobs.
REPORTS = tuple(
    name
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    and name not in ("table", "history", "staged")
)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"aerolake-{args.command}").getOrCreate()
    if args.command == "refresh":
        inputs = warehouse.WarehouseInputs(args.feed, args.history, args.airlines, args.airports, not args.json_lines)
        counts = warehouse.refresh_warehouse(
            spark,
            inputs,
            warehouse.Warehouse(args.warehouse),
            export_dir=args.export,
            fail_on_check=args.fail_on_check,
            raw_partition_by=["flight_date"] if args.partition_by_date else None,
        )
        counts.show(truncate=False)
    elif args.command == "report":
        result = getattr(jobs, args.name)(spark, args.tables)
        if args.format == "csv":
            result.write.mode("overwrite").options(**sinks.CSV_EXPORT_OPTIONS).csv(args.out)
        elif args.format == "json":
            result.write.mode("overwrite").option("ignoreNullFields", "false").json(args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    elif args.command == "daily":
        airlines = files.read_airlines_csv(spark, args.airlines)
        airports = files.read_airports_csv(spark, args.airports)
        report = warehouse.daily_csv_refresh(
            spark, args.history, airlines, airports, args.cleaned, warehouse.Warehouse(args.warehouse), args.retries
        )
        report.show(truncate=False)
    else:
        out = args.out.rstrip("/")
        airlines = files.read_airlines_csv(spark, args.airlines)
        airports = files.read_airports_csv(spark, args.airports)
        history_raw = cleaning.clean_flights(files.read_flights_csv(spark, args.history))
        history = live.history_all_partials(history_raw, f"{out}/history-{spark.sparkContext.applicationId}")
        stream = live.read_flight_stream(spark, args.arrivals, max_files_per_trigger=args.max_files_per_trigger)
        queries = [
            live.start_stream_ingest(stream, args.fact or f"{out}/fact", f"{out}/_checkpoints/ingest"),
            live.start_live_count(stream, f"{out}/count", f"{out}/_checkpoints/count"),
            live.start_stream_marts(stream, history, airlines, airports, f"{out}/marts", f"{out}/_checkpoints/marts"),
        ]
        spark.streams.awaitAnyTermination()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    return 0


if __name__ == "__main__":
    sys.exit(main())
