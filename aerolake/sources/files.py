"""Scans of flight CSV drops, feed JSON, landed API pages and lookup files.

Every scan uses a declared schema: no inference pass runs over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.joins import sized_broadcast

Paths = str | Sequence[str]


def _paths(path: Paths) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def _csv_reader(spark: SparkSession, schema, mode: str = "FAILFAST"):
    # Standard CSV: quotes inside a quoted field are doubled.  Text is kept
    # as written (no trimming); an empty field reads as null.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", mode)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
    )


def read_flights_csv(spark: SparkSession, path: Paths, mode: str = "FAILFAST") -> DataFrame:
    """Scan headered flight CSV files (18 columns) into typed rows.

    Clock times stay text, so ``0830`` and ``830`` are read as written.
    Files split across tasks, so a large drop scans in parallel.  A
    malformed line fails the scan (``mode="FAILFAST"``); ``"PERMISSIVE"``
    reads it as nulls instead.
    """
    return _csv_reader(spark, schemas.FLIGHT_CSV, mode).csv(_paths(path))


def read_lookup_csv(spark: SparkSession, path: Paths, schema) -> DataFrame:
    """Scan a headered lookup file with a declared schema; values kept exactly."""
    return _csv_reader(spark, schema).csv(_paths(path))


def read_airlines_csv(spark: SparkSession, path: Paths) -> DataFrame:
    """Scan a headered airline lookup file (carrier_code, airline_name)."""
    return _csv_reader(spark, schemas.AIRLINES).csv(_paths(path))


def read_airports_csv(spark: SparkSession, path: Paths) -> DataFrame:
    """Scan a headered airport lookup file with typed coordinates."""
    return _csv_reader(spark, schemas.AIRPORTS).csv(_paths(path))


def read_feed_json(spark: SparkSession, path: Paths, multi_line: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """Scan flight-feed JSON with the declared nested record schema.

    ``multi_line=True`` reads files that each hold one (pretty-printed)
    top-level array of records; such a file cannot be split, so parallelism
    comes from the number of files.  ``multi_line=False`` reads JSON Lines
    (one record or one array per line), which splits freely.  A missing
    path fails the scan, and so does malformed JSON: read permissively it
    would become an empty record, which the feed defaults would turn into
    a made-up flight.
    """
    return (
        spark.read.schema(schemas.FEED_RECORD)
        .option("multiLine", multi_line)
        .option("mode", mode)
        .json(_paths(path))
    )


def read_feed_pages(spark: SparkSession, path: Paths, fmt: str = "parquet") -> DataFrame:
    """Scan landed API pages (``parquet`` or ``json``)."""
    reader = spark.read.format(fmt)
    if fmt != "parquet":  # Parquet carries its own schema
        reader = reader.schema(schemas.FEED_PAGE)
    return reader.load(_paths(path))


def page_failures(pages: DataFrame) -> DataFrame:
    """One row per error page: its pull and page with the error's code and message."""
    return pages.where(F.col("error").isNotNull()).select(
        "pull_id",
        "page_num",
        F.col("error.code").alias("error_code"),
        F.col("error.message").alias("error_message"),
    )


def good_records(pages: DataFrame, failures: DataFrame) -> DataFrame:
    """The records of pulls without an error page, tagged with ``pull_id`` and ``page_num``.

    A pull is all pages that share ``pull_id``.  ``failures`` are the
    ``page_failures`` of the same pages; store them first, so that the pages
    are not searched for errors again.
    """
    failed_pulls = failures.select("pull_id").distinct()
    good_pages = pages.join(sized_broadcast(failed_pulls), "pull_id", "left_anti")
    return good_pages.select("pull_id", "page_num", F.inline(F.col("data"))).select(
        "pull_id", "page_num", *schemas.FEED_COLUMNS
    )
