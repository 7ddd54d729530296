"""Cleaning: CSV rows and feed records into the 20-column raw_flights shape.

All steps are narrow projections (no shuffle): they fuse into the scan's
whole-stage-codegen pipeline and run wherever the data is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import schemas
from aerolake.functions.causes import LATE_AFTER_MINUTES, attributed_causes, backfilled_causes
from aerolake.functions.clock import hhmm_on_date, iso_clock, iso_wall_clock, pad_hhmm

# ---------------------------------------------------------------- CSV path


def fill_cause_nulls(flights: DataFrame) -> DataFrame:
    """Missing cause minutes become 0; departure and arrival delays stay null."""
    return flights.fillna(0, subset=list(schemas.RAW_CAUSE_COLUMNS))


def cast_raw_types(flights: DataFrame) -> DataFrame:
    """Type loosely-read CSV rows: flags and minutes as int, text as string,
    ``yyyy-MM-dd`` text as a date.  Already-typed columns pass unchanged."""
    casts = {}
    for field in schemas.FLIGHT_CSV.fields:
        if field.name not in flights.columns:
            continue
        c = F.col(field.name)
        if field.name == "flight_date":
            casts[field.name] = c.cast("string").try_cast("date")
        elif isinstance(field.dataType, T.IntegerType):
            casts[field.name] = c.try_cast("int")
        else:
            casts[field.name] = c.cast("string")
    return flights.withColumns(casts)


def pad_clock_times(flights: DataFrame) -> DataFrame:
    """Left-pad ``dep_time`` and ``arr_time`` to four characters (``830`` -> ``0830``)."""
    return flights.withColumns(
        {"dep_time": pad_hhmm(F.col("dep_time")), "arr_time": pad_hhmm(F.col("arr_time"))}
    )


def build_timestamps(flights: DataFrame) -> DataFrame:
    """Add wall-clock ``dep_timestamp`` and ``arr_timestamp``.

    Both use the flight date, so an overnight arrival precedes its
    departure; an invalid clock (``2400``) or null gives null.
    """
    return flights.withColumns(
        {
            "dep_timestamp": hhmm_on_date(F.col("flight_date"), F.col("dep_time")),
            "arr_timestamp": hhmm_on_date(F.col("flight_date"), F.col("arr_time")),
        }
    )


def clean_flights(flights: DataFrame) -> DataFrame:
    """CSV flight rows -> raw_flights: fill causes, pad clocks, derive timestamps."""
    out = build_timestamps(pad_clock_times(fill_cause_nulls(flights)))
    return out.select(*schemas.RAW_COLUMNS)


# --------------------------------------------------------------- feed path


def _non_empty(c: Column) -> Column:
    """Null for null or empty text, else the text (white space counts)."""
    return F.when(c != "", c)


def normalize_carrier(airline: Column) -> Column:
    """First non-empty of airline code, airline name, ``UA``; two characters, upper case."""
    pick = F.coalesce(_non_empty(airline.getField("iata")), _non_empty(airline.getField("name")), F.lit("UA"))
    return F.upper(F.substring(pick, 1, 2))


def default_delay(text: Column) -> Column:
    """Delay text to whole minutes, truncated toward zero; 0 when missing or unreadable."""
    exact = text.try_cast("decimal(38,18)")
    return F.coalesce(exact.try_cast("int"), F.lit(0))


def status_flag(status: Column, value: str) -> Column:
    """1 when the status equals ``value`` exactly (case and spaces matter), else 0."""
    return F.when(status == value, F.lit(1)).otherwise(F.lit(0))


def attribute_delay(flights: DataFrame, late_after: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Set the five cause columns from ``arr_delay`` by fixed truncated shares."""
    return flights.withColumns(attributed_causes(F.col("arr_delay"), late_after))


# Defaults for feed records that lack a value.
DEFAULT_FLIGHT_NUMBER = "000"
DEFAULT_ORIGIN = "ATL"
DEFAULT_DEST = "ORD"
ORIGIN_CITY_SUFFIX = " Hub Airport"
DEST_CITY_SUFFIX = " Destination Airport"


def flatten_feed(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nested feed records -> raw_flights (one select, no shuffle).

    A null sub-object acts as all its fields null.  Missing numbers and
    airports take the feed defaults; cities default only when null (an
    empty name is kept); delays default to 0; flags come from the exact
    status text; causes are attributed from the arrival delay.  The feed's
    columns in ``keep`` stay, behind the others.
    """
    dep, arr = F.col("departure"), F.col("arrival")
    origin = F.coalesce(_non_empty(dep.getField("iata")), F.lit(DEFAULT_ORIGIN))
    dest = F.coalesce(_non_empty(arr.getField("iata")), F.lit(DEFAULT_DEST))
    arr_delay = default_delay(arr.getField("delay"))
    status = F.col("flight_status")
    base = {
        "flight_date": F.col("flight_date").try_cast("date"),
        "carrier": normalize_carrier(F.col("airline")),
        "flight_num": F.coalesce(_non_empty(F.col("flight").getField("number")), F.lit(DEFAULT_FLIGHT_NUMBER)),
        "origin": origin,
        "origin_city": F.coalesce(dep.getField("airport"), F.concat(origin, F.lit(ORIGIN_CITY_SUFFIX))),
        "dest": dest,
        "dest_city": F.coalesce(arr.getField("airport"), F.concat(dest, F.lit(DEST_CITY_SUFFIX))),
        "dep_time": iso_clock(dep.getField("scheduled")),
        "dep_delay": default_delay(dep.getField("delay")),
        "arr_time": iso_clock(arr.getField("scheduled")),
        "arr_delay": arr_delay,
        "cancelled": status_flag(status, "cancelled"),
        "diverted": status_flag(status, "diverted"),
        **attributed_causes(arr_delay),
        "dep_timestamp": iso_wall_clock(dep.getField("scheduled")),
        "arr_timestamp": iso_wall_clock(arr.getField("scheduled")),
    }
    return feed.select(*[base[c].alias(c) for c in schemas.RAW_COLUMNS], *keep)


# ------------------------------------------------------- combined raw rows


def combine_flights(*raw: DataFrame) -> DataFrame:
    """Bag union of raw_flights sets by column name; nothing is deduplicated."""
    first, *rest = [r.select(*schemas.RAW_COLUMNS) for r in raw]
    for r in rest:
        first = first.unionByName(r)
    return first


# The replacement destination of a self-route, and the one used when the
# origin already is that airport.
SELF_ROUTE_DEST = "LHR"
SELF_ROUTE_ALT_DEST = "DXB"


def repair_self_routes(raw: DataFrame, dest: str = SELF_ROUTE_DEST, alt_dest: str = SELF_ROUTE_ALT_DEST) -> DataFrame:
    """Where origin equals dest (exact text), dest becomes ``dest``, or
    ``alt_dest`` when the origin is ``dest``.  Idempotent."""
    o, d = F.col("origin"), F.col("dest")
    fixed = F.when(o == dest, F.lit(alt_dest)).otherwise(F.lit(dest))
    return raw.withColumn("dest", F.when(o == d, fixed).otherwise(d))


def backfill_delay_causes(raw: DataFrame, late_after: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Fill rounded fixed-share causes on late rows whose carrier share is 0."""
    c = F.col
    return raw.withColumns(
        backfilled_causes(
            c("arr_delay"),
            c("carrier_delay"),
            c("security_delay"),
            c("weather_delay"),
            c("nas_delay"),
            c("late_aircraft_delay"),
            late_after,
        )
    )


# ------------------------------------------------------------------ staging

STAGE_RENAMES = (
    ("flight_date", "flight_date"),
    ("carrier", "carrier_code"),
    ("flight_num", "flight_number"),
    ("origin", "origin_airport"),
    ("origin_city", "origin_city"),
    ("dest", "dest_airport"),
    ("dest_city", "dest_city"),
    ("dep_time", "scheduled_dep_time"),
    ("dep_delay", "dep_delay_mins"),
    ("arr_time", "scheduled_arr_time"),
    ("arr_delay", "arr_delay_mins"),
)


def stage_flights(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """raw_flights -> stg_flights: renamed, typed; a flag is true only when it equals 1.

    The columns ``keep`` are carried along unchanged.
    """
    cols = [F.col(src).alias(dst) for src, dst in STAGE_RENAMES]
    cols.append(F.coalesce(F.col("cancelled") == 1, F.lit(False)).alias("is_cancelled"))
    cols.append(F.coalesce(F.col("diverted") == 1, F.lit(False)).alias("is_diverted"))
    cols += [F.col(r).cast("int").alias(s) for r, s in zip(schemas.RAW_CAUSE_COLUMNS, schemas.STAGED_CAUSE_COLUMNS)]
    cols.append(F.col("dep_timestamp").cast("timestamp_ntz").alias("actual_dep_timestamp"))
    cols.append(F.col("arr_timestamp").cast("timestamp_ntz").alias("actual_arr_timestamp"))
    return raw.select(*cols, *keep)


def stream_rows_to_raw(stream: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Live arrival rows -> raw_flights: drop ``received_at``, attribute causes; ``keep`` is carried along."""
    return attribute_delay(stream.drop("received_at")).select(*schemas.RAW_COLUMNS, *keep)
