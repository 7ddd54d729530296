"""Warehouse jobs: land inputs, store raw_flights, stage, build marts, check, export.

``raw_flights`` shows two kinds of rows: those of the last refresh, which the
next one replaces, and those added since from other sources (API pulls, live
arrivals), which stay.  Added rows name their source, so what is already there
is read from the rows themselves.  An addition becomes visible by one change of
the catalog, whole or not at all.  Every part is stored with its mart partials,
so after an addition the marts are rebuilt without reading old flights.

A warehouse used by several applications needs a catalog that outlives them,
such as a Hive metastore, and one writing job at a time.

Each job is one Spark plan per stored table.  Flight rows never reach the
Spark driver: only row counts (observed during writes) and the few rows of the
check report do.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators import cleaning, marts, quality
from aerolake.sources import files, sinks

log = logging.getLogger(__name__)

MART_TABLES = ("fct_delays", "mart_route_performance", "mart_congestion")


@dataclass(frozen=True)
class Warehouse:
    """A folder of stored tables, one sub-folder per table."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


def load_seed(spark: SparkSession, path: str, schema, name: str, location: str) -> tuple[DataFrame, int]:
    """Load a headered lookup file into table ``name`` at ``location``, replacing it.

    Returns the stored table and the rows loaded.
    """
    rows = sinks.materialize_table(files.read_lookup_csv(spark, path, schema), name, location)
    return spark.table(name), rows


def load_dimensions(
    spark: SparkSession, airlines_csv: str, airports_csv: str, wh: Warehouse, counts: dict[str, int] | None = None
) -> dict[str, DataFrame]:
    """Load both lookup files into tables ``airlines`` and ``airports``, replacing them.

    Lookup codes must be unique: a repeated code would multiply mart rows.
    Rows loaded per table are added to ``counts`` when it is given.
    """
    out = {}
    for name, path, schema in (
        ("airlines", airlines_csv, schemas.AIRLINES),
        ("airports", airports_csv, schemas.AIRPORTS),
    ):
        out[name], rows = load_seed(spark, path, schema, name, wh.path(name))
        if counts is not None:
            counts[name] = rows
    return out


# Staging columns checked for nulls, by the raw column they are renamed from.
STAGED_FROM_RAW = {staged: raw for raw, staged in cleaning.STAGE_RENAMES}


def staging_null_counts(rules=quality.DEFAULT_RULES) -> dict[str, Column]:
    """Null counts of the staging rules' columns, as metrics over raw rows."""
    return {
        f"nulls:{col}": F.count_if(F.col(STAGED_FROM_RAW[col]).isNull())
        for col in rules.get("stg_flights", ())
    }


def clean_flight_csv(
    spark: SparkSession,
    csv_path: str,
    out_path: str,
    partition_by: list[str] | None = None,
    observed: dict | None = None,
) -> DataFrame:
    """Read flight CSV, clean it and overwrite the raw_flights Parquet dataset at ``out_path``.

    The staging rules' null counts are observed during the write and added
    to ``observed`` when it is given.
    """
    raw = cleaning.clean_flights(files.read_flights_csv(spark, csv_path))
    metrics = sinks.write_parquet(raw, out_path, partition_by, metrics=staging_null_counts())
    if observed is not None:
        observed.update(_staging_failures(metrics))
    log.info("cleaned %d flight rows into %s", metrics["rows"], out_path)
    return spark.read.parquet(out_path)


def _staging_failures(metrics: dict) -> dict[tuple[str, str], int]:
    return {("stg_flights", k.split(":", 1)[1]): int(v) for k, v in metrics.items() if k.startswith("nulls:")}


# Table of the flights added since the last refresh and before; one partition an addition.
ADDITIONS = "flight_additions"


def _additions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The flights added to this warehouse, with their ``source`` and ``load``."""
    root = wh.path(ADDITIONS)
    if spark.catalog.tableExists(ADDITIONS):
        if spark.sql(f"SHOW TBLPROPERTIES {ADDITIONS} ('warehouse')").first()["value"] == root:
            return spark.table(ADDITIONS)
        # The name stands for another warehouse's additions; its files stay.
        spark.sql(f"DROP TABLE {ADDITIONS}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_FLIGHTS)
    spark.sql(
        f"CREATE TABLE {ADDITIONS} ({columns}, source string, load string) USING parquet "
        f"PARTITIONED BY (load) TBLPROPERTIES ('warehouse' = '{root}') LOCATION '{root}'"
    )
    return spark.table(ADDITIONS)


def _write_flights(
    flights: DataFrame, folder: str, metrics: dict[str, Column] | None = None, partition_by: list[str] | None = None
) -> dict:
    """Write flights and, beside them, their mart partials; returns ``rows`` and the metrics."""
    observed = sinks.write_parquet(flights, f"{folder}/flights", partition_by, metrics=metrics or {})
    stored = flights.sparkSession.read.schema(flights.schema).parquet(f"{folder}/flights")
    sinks.write_parquet(marts.all_mart_partials(cleaning.stage_flights(stored)), f"{folder}/partials")
    return observed


def store_flights(
    flights: DataFrame, wh: Warehouse, metrics: dict[str, Column] | None = None, partition_by: list[str] | None = None
) -> dict:
    """Replace the refreshed rows of raw_flights by ``flights``; added rows stay.

    Returns the ``rows`` written and the ``metrics`` observed over them.
    """
    spark = flights.sparkSession
    version = sinks.next_version(spark, "raw_flights")
    folder = wh.path(f"raw_flights/v{version}")
    flights = flights.select(*schemas.RAW_COLUMNS)
    observed = _write_flights(flights, folder, metrics, partition_by)
    if partition_by and not observed["rows"]:
        _write_flights(flights, folder)  # without rows there are no partitions to read columns from
    _additions(spark, wh)
    # A partition's values are read from folder names, so every column is given its type.
    typed = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.RAW_FLIGHTS)
    shown = f"SELECT {typed} FROM parquet.`{folder}/flights` UNION ALL SELECT {typed} FROM {ADDITIONS}"
    sinks.point_table(spark, "raw_flights", version, shown)
    return observed


def add_flights(flights: DataFrame, wh: Warehouse) -> int:
    """Append flights to raw_flights, each ``source`` once; returns the rows added.

    ``flights`` has the columns of raw_flights, in any order, and ``source``,
    the name of the file or pull that a row comes from.  A source must come
    whole: rows of one that is already there are left out.  Repeated rows stay.
    """
    spark = flights.sparkSession
    new = unseen(flights, wh).select(*schemas.RAW_COLUMNS, "source")
    load = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    folder = wh.path(f"{ADDITIONS}/{load}")
    rows = int(_write_flights(new, folder)["rows"])
    if rows:
        spark.sql(f"ALTER TABLE {ADDITIONS} ADD PARTITION (load = '{load}') LOCATION '{folder}/flights'")
    return rows


def unseen(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """The rows whose ``source`` has not been added to the warehouse."""
    return rows.join(_additions(rows.sparkSession, wh).select("source").distinct(), "source", "left_anti")


def flight_partials(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored mart partials of every row in raw_flights."""
    _additions(spark, wh)
    version = spark.sql("SHOW TBLPROPERTIES raw_flights ('version')").first()["value"]
    loads = [r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {ADDITIONS}").collect()]
    parts = [wh.path(f"raw_flights/v{version}/partials"), *(wh.path(f"{ADDITIONS}/{load}/partials") for load in loads)]
    stored = spark.read.parquet(*parts)
    return marts.merge_partials(stored, ["grouping_set", *marts.all_mart_keys()])


def load_feed_warehouse(
    spark: SparkSession,
    feed_json: str,
    history: DataFrame,
    wh: Warehouse,
    multi_line: bool = True,
    partition_by: list[str] | None = None,
    observed: dict | None = None,
) -> tuple[DataFrame, int]:
    """Store raw_flights = self-routes repaired over feed rows plus history rows.

    The feed rows, the appended history and the repair form one lazy plan
    written once, so the table is never rewritten in place.  Rows added from
    other sources stay.  History causes are not back-filled: their zero
    carrier shares are real.  A missing feed path fails the job.
    ``partition_by=["flight_date"]`` lays a large table out for date pruning.
    The staging rules' null counts are observed during the write and added to
    ``observed`` when it is given.  Returns the stored table and its row count.
    """
    feed = cleaning.flatten_feed(files.read_feed_json(spark, feed_json, multi_line))
    raw = cleaning.repair_self_routes(cleaning.combine_flights(feed, history))
    metrics = store_flights(raw, wh, staging_null_counts(), partition_by)
    counts = [F.count(F.lit(1)).alias("rows"), *(m.alias(k) for k, m in staging_null_counts().items())]
    added = _additions(spark, wh).agg(*counts).first().asDict()
    total = {k: int(v) + int(added[k]) for k, v in metrics.items()}
    if observed is not None:
        observed.update(_staging_failures(total))
    log.info("stored %d rows in raw_flights, %d of them added earlier", total["rows"], added["rows"])
    return spark.table("raw_flights"), total["rows"]


def build_marts(
    raw: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    wh: Warehouse,
    counts: dict[str, int] | None = None,
    partials: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Expose stg_flights as a view and store the three marts as tables.

    The marts are finished from the partials of all three, a few rows per
    group.  ``partials`` are those of ``raw`` where they are stored already;
    otherwise raw rows are scanned once, and the partials of one grouping-sets
    aggregation are stored as table ``mart_partials``.  Rows stored per mart
    are added to ``counts`` when it is given.
    """
    spark = raw.sparkSession
    stg = sinks.register_view(cleaning.stage_flights(raw), "stg_flights")
    if partials is None:
        sinks.materialize_table(marts.all_mart_partials(stg), "mart_partials", wh.path("mart_partials"))
        partials = spark.table("mart_partials")
    finished = {n: marts.finish(n, marts.mart_partials_of(partials, n), airlines, airports) for n in MART_TABLES}
    stored = sinks.run_concurrently(
        [lambda n=n: sinks.materialize_table(finished[n], n, wh.path(n)) for n in MART_TABLES]
    )
    out = {"stg_flights": stg}
    for name, rows in zip(MART_TABLES, stored):
        if counts is not None:
            counts[name] = rows
        out[name] = spark.table(name)
    return out


def rebuild_marts(
    spark: SparkSession, airlines: DataFrame, airports: DataFrame, wh: Warehouse, counts: dict[str, int] | None = None
) -> dict[str, DataFrame]:
    """Bring the marts up to date with raw_flights, from stored partials; no flight is read."""
    return build_marts(spark.table("raw_flights"), airlines, airports, wh, counts, flight_partials(spark, wh))


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], export_dir: str) -> DataFrame:
    """Export staging, marts and dimensions as headered CSV folders; one status per table.

    Staging has a line for every flight, about ten times the size of the stored
    table, so its files are gzip-compressed; the others are plain text.
    """
    order = ("stg_flights", *MART_TABLES, "airlines", "airports")
    return sinks.export_csv(spark, {t: tables[t] for t in order if t in tables}, export_dir, compressed=["stg_flights"])


def fold_arrivals(
    spark: SparkSession, fact_path: str, airlines: DataFrame, airports: DataFrame, wh: Warehouse, export_dir: str | None = None
) -> dict[str, DataFrame]:
    """Append ingested live arrivals to raw_flights, then rebuild and export the marts.

    ``fact_path`` is the folder that the stream ingest writes.  Its files are
    complete and never change, so each is a source of its own: a second run
    reads and adds only files that have arrived since, and repeated arrivals
    stay repeated.

    Live marts take their history from the batch sources, not from
    raw_flights, so folded arrivals count once there too.
    """
    source = F.col("_metadata.file_path").alias("source")
    # Names of new files, of which the Spark driver lists all anyway.
    new = [r["source"] for r in unseen(spark.read.parquet(fact_path).select(source).distinct(), wh).collect()]
    if new:
        rows = add_flights(spark.read.schema(schemas.RAW_FLIGHTS).parquet(*new).select("*", source), wh)
        log.info("appended %d live arrivals to raw_flights", rows)
    tables = rebuild_marts(spark, airlines, airports, wh)
    if export_dir is not None:
        export_tables(spark, {**tables, "airlines": airlines, "airports": airports}, export_dir)
    return tables


def load_pulls(spark: SparkSession, pages: DataFrame, airlines: DataFrame, airports: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Append the records of newly landed API pulls to raw_flights, then rebuild and check the marts.

    ``pages`` holds whole pulls.  Only pulls without an error page are loaded;
    the error pages of the others are stored as table ``failed_feed_pulls``.
    Each pull is a source of its own, so loading the same pages again adds
    nothing.
    """
    failed = sinks.materialize_table(files.page_failures(pages), "failed_feed_pulls", wh.path("failed_feed_pulls"))
    records = files.good_records(pages, spark.table("failed_feed_pulls"))
    if failed:
        log.warning("%d failed feed pages were set aside in failed_feed_pulls", failed)
    source = F.concat(F.lit("pull "), F.coalesce(F.col("pull_id").cast("string"), F.lit("without id")))
    flights = cleaning.flatten_feed(records.withColumn("source", source), keep=["source"])
    rows = add_flights(cleaning.repair_self_routes(flights), wh)
    log.info("appended %d feed records to raw_flights", rows)
    tables = rebuild_marts(spark, airlines, airports, wh)
    sinks.materialize_table(quality.run_checks(tables), "check_report", wh.path("check_report"))
    return tables


@dataclass(frozen=True)
class WarehouseInputs:
    """Landed inputs of a full rebuild."""

    feed_json: str
    history_csv: str
    airlines_csv: str
    airports_csv: str
    feed_multi_line: bool = True


def refresh_warehouse(
    spark: SparkSession,
    inputs: WarehouseInputs,
    wh: Warehouse,
    export_dir: str | None = None,
    fail_on_check: bool = False,
    raw_partition_by: list[str] | None = None,
) -> DataFrame:
    """Rebuild everything in one run, keeping added flights; report the stored tables' sizes.

    Loads dimensions, stores raw_flights (feed plus cleaned CSV history,
    self-routes repaired), exposes stg_flights, stores the marts, runs the
    not-null checks (warn, or fail with ``fail_on_check``) and exports.  The
    tables ``check_report`` and ``export_status`` keep their outcomes.  A build
    error aborts the run; a rerun replaces every table.  Readers find each
    table throughout.
    """
    counts: dict[str, int] = {}
    dims = load_dimensions(spark, inputs.airlines_csv, inputs.airports_csv, wh, counts)
    history = cleaning.clean_flights(files.read_flights_csv(spark, inputs.history_csv))
    known: dict[tuple[str, str], int] = {}
    raw, counts["raw_flights"] = load_feed_warehouse(
        spark, inputs.feed_json, history, wh, inputs.feed_multi_line, raw_partition_by, known
    )
    counts["stg_flights"] = counts["raw_flights"]  # staging is a view: one row per raw row
    tables = {"raw_flights": raw, **rebuild_marts(spark, dims["airlines"], dims["airports"], wh, counts), **dims}
    report = quality.run_checks(tables, fail=fail_on_check, known=known)
    sinks.materialize_table(report, "check_report", wh.path("check_report"))
    if export_dir is not None:
        sinks.materialize_table(export_tables(spark, tables, export_dir), "export_status", wh.path("export_status"))
    order = ("raw_flights", "stg_flights", *MART_TABLES, "airlines", "airports")
    return quality.counts_frame(spark, {t: counts[t] for t in order})


def with_retries(job: Callable[[], DataFrame], retries: int = 2, wait_seconds: float = 5.0) -> DataFrame:
    """Run ``job``; on failure run it again, up to ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            return job()
        except Exception:
            if attempt == retries:
                raise
            log.warning("run failed (attempt %d of %d); retrying", attempt + 1, retries + 1, exc_info=True)
            time.sleep(wait_seconds)
    raise AssertionError("unreachable")


def daily_csv_refresh(
    spark: SparkSession,
    csv_path: str,
    airlines: DataFrame,
    airports: DataFrame,
    cleaned_path: str,
    wh: Warehouse,
    retries: int = 2,
) -> DataFrame:
    """The scheduled daily batch: clean the day's CSV, rebuild staging and marts, check.

    Rerunning a day replaces its outputs.  A failed run is retried
    ``retries`` times.  Returns the not-null check report.
    """

    def run() -> DataFrame:
        known: dict[tuple[str, str], int] = {}
        raw = clean_flight_csv(spark, csv_path, cleaned_path, observed=known)
        tables = build_marts(raw, airlines, airports, wh)
        return quality.run_checks(tables, known=known)

    return with_retries(run, retries)
