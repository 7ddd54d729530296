"""Data-quality checks and table sizes.

Each table is scanned once for all of its rules: one global aggregate of
``count_if(col IS NULL)`` per column, unpivoted to one row per rule.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# The not-null rules run after every build: table -> columns.
DEFAULT_RULES: dict[str, tuple[str, ...]] = {
    "stg_flights": ("flight_number", "carrier_code", "origin_airport", "dest_airport"),
    "fct_delays": ("flight_date", "carrier_code"),
    "mart_route_performance": ("origin_airport", "dest_airport"),
    "mart_congestion": ("dep_hour", "day_of_week"),
}


class QualityCheckFailed(RuntimeError):
    """Raised when a run is asked to fail on any failing rule."""


def null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is null (an empty string is not null)."""
    return df.where(F.col(column).isNull())


def quality_report(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Sequence[str]] = DEFAULT_RULES,
    known: Mapping[tuple[str, str], int] | None = None,
) -> DataFrame:
    """One row per rule: failures, should_warn, should_error.

    Both flags are true exactly when the rule has failures.  ``known``
    holds failure counts already measured, for example null counts
    observed while a table was written; those rules scan nothing.
    """
    known = dict(known or {})
    parts = []
    for table, columns in rules.items():
        done = [col for col in columns if (table, col) in known]
        if done:
            spark = tables[table].sparkSession
            rows = [(table, col, int(known[(table, col)])) for col in done]
            parts.append(spark.createDataFrame(rows, "table_name string, column_name string, failures bigint"))
        columns = [col for col in columns if (table, col) not in known]
        if not columns:
            continue
        counts = tables[table].agg(
            *[F.count_if(F.col(col).isNull()).cast("long").alias(col) for col in columns]
        )
        long = counts.unpivot([], list(columns), "column_name", "failures")
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name", "failures"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    failing = F.col("failures") > 0
    return report.select(
        "table_name",
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        failing.alias("should_warn"),
        failing.alias("should_error"),
    )


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("failures", T.LongType(), False),
        T.StructField("should_warn", T.BooleanType(), False),
        T.StructField("should_error", T.BooleanType(), False),
    ]
)


def run_checks(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Sequence[str]] = DEFAULT_RULES,
    fail: bool = False,
    known: Mapping[tuple[str, str], int] | None = None,
) -> DataFrame:
    """Run the rules once, warn (or with ``fail`` raise) on failures, return the report.

    The report has one row per rule, so it is collected once and returned
    as a small DataFrame of those rows; the tables are not scanned again.
    """
    rows = [tuple(r) for r in quality_report(tables, rules, known).collect()]
    report = next(iter(tables.values())).sparkSession.createDataFrame(rows, REPORT_SCHEMA)
    _warn_or_fail([(t, col, n) for t, col, n, _, _ in rows if n > 0], fail)
    return report


def _warn_or_fail(failing: list[tuple[str, str, int]], fail: bool) -> None:
    for table, column, n in failing:
        log.warning("not-null check failed: %s.%s has %d null values", table, column, n)
    if failing and fail:
        raise QualityCheckFailed(f"{len(failing)} not-null checks failed: {failing}")


def enforce(report: DataFrame, fail: bool = False) -> list[tuple[str, str, int]]:
    """Warn about failing rules; with ``fail`` raise instead.

    The report is a handful of rows (one per rule), so collecting it is
    bounded.  Returns the failing (table, column, failures) triples.
    """
    failing = [
        (r["table_name"], r["column_name"], int(r["failures"]))
        for r in report.where(F.col("failures") > 0).collect()
    ]
    _warn_or_fail(failing, fail)
    return failing


COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """(table_name, row_count) rows from counts already known, e.g. observed during writes."""
    return spark.createDataFrame([(name, int(n)) for name, n in counts.items()], COUNTS_SCHEMA)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeats and all-null rows counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("long").alias("row_count"))


def unmatched_codes(stg: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes that flights use but the lookups lack, with the flights affected.

    Codes compare as exact text.  A flight counts once for each code it
    uses; null codes are not listed.
    """

    def code(lookup: str, column: str):
        return F.struct(F.lit(lookup).alias("lookup"), F.col(column).alias("code"))

    uses = F.array(code("airlines", "carrier_code"), code("airports", "origin_airport"), code("airports", "dest_airport"))
    used = (
        stg.select(F.inline(F.array_distinct(uses)))
        .where(F.col("code").isNotNull())
        .groupBy("lookup", "code")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    known = airlines.select(F.inline(F.array(code("airlines", "carrier_code")))).unionByName(
        airports.select(F.inline(F.array(code("airports", "iata_code"))))
    )
    return used.join(known, ["lookup", "code"], "left_anti")
