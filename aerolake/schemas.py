"""Declared schemas of every input and of the cleaned fact table.

Nothing is inferred: CSV and JSON scans use these schemas so that clock
times keep their leading zeros, feed delays keep their text, and no extra
inference pass runs over the input.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five delay causes, in reporting order.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")

RAW_CAUSE_COLUMNS = tuple(f"{c}_delay" for c in CAUSES)
STAGED_CAUSE_COLUMNS = tuple(f"{c}_delay_mins" for c in CAUSES)


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


# Headered flight CSV: 18 columns in file order.
FLIGHT_CSV = _fields(
    [
        ("flight_date", T.DateType()),
        ("carrier", T.StringType()),
        ("flight_num", T.StringType()),
        ("origin", T.StringType()),
        ("origin_city", T.StringType()),
        ("dest", T.StringType()),
        ("dest_city", T.StringType()),
        ("dep_time", T.StringType()),
        ("dep_delay", T.IntegerType()),
        ("arr_time", T.StringType()),
        ("arr_delay", T.IntegerType()),
        ("cancelled", T.IntegerType()),
        ("diverted", T.IntegerType()),
        ("carrier_delay", T.IntegerType()),
        ("weather_delay", T.IntegerType()),
        ("nas_delay", T.IntegerType()),
        ("security_delay", T.IntegerType()),
        ("late_aircraft_delay", T.IntegerType()),
    ]
)

# raw_flights: the CSV columns plus wall-clock departure and arrival.
RAW_FLIGHTS = T.StructType(
    FLIGHT_CSV.fields
    + [
        T.StructField("dep_timestamp", T.TimestampNTZType(), True),
        T.StructField("arr_timestamp", T.TimestampNTZType(), True),
    ]
)
RAW_COLUMNS = tuple(RAW_FLIGHTS.fieldNames())

_ENDPOINT = _fields(
    [
        ("airport", T.StringType()),
        ("iata", T.StringType()),
        ("delay", T.StringType()),
        ("scheduled", T.StringType()),
        ("estimated", T.StringType()),
        ("actual", T.StringType()),
    ]
)

# One flight-status feed record.  Every leaf is text: delays are declared
# as strings so that `4`, `5.7` and `n/a` all survive the scan.
FEED_RECORD = _fields(
    [
        ("flight_date", T.StringType()),
        ("flight_status", T.StringType()),
        ("departure", _ENDPOINT),
        ("arrival", _ENDPOINT),
        ("airline", _fields([("name", T.StringType()), ("iata", T.StringType())])),
        ("flight", _fields([("number", T.StringType()), ("iata", T.StringType())])),
    ]
)
FEED_COLUMNS = tuple(FEED_RECORD.fieldNames())

# One landed API response page: records under `data`, or an `error`.
FEED_PAGE = _fields(
    [
        ("page_id", T.LongType()),
        ("pull_id", T.LongType()),
        ("page_num", T.IntegerType()),
        ("fetched_at", T.TimestampNTZType()),
        ("data", T.ArrayType(FEED_RECORD, True)),
        ("error", _fields([("code", T.StringType()), ("message", T.StringType())])),
    ]
)

# Live arrivals: raw columns without causes, stamped with `received_at`.
FLIGHT_STREAM = T.StructType(
    [T.StructField("received_at", T.TimestampNTZType(), True)]
    + [f for f in RAW_FLIGHTS.fields if f.name not in RAW_CAUSE_COLUMNS]
)

# Later changes to live arrivals, which have no key of their own.
FLIGHT_CORRECTIONS = _fields(
    [
        ("correction_id", T.LongType()),
        ("issued_at", T.TimestampNTZType()),
        ("received_at", T.TimestampNTZType()),
        ("carrier", T.StringType()),
        ("flight_num", T.StringType()),
        ("withdrawn", T.BooleanType()),
        ("dep_delay", T.IntegerType()),
        ("arr_delay", T.IntegerType()),
        ("cancelled", T.IntegerType()),
        ("diverted", T.IntegerType()),
    ]
)

AIRLINES = _fields([("carrier_code", T.StringType()), ("airline_name", T.StringType())])

AIRPORTS = _fields(
    [
        ("iata_code", T.StringType()),
        ("airport_name", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("country", T.StringType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
    ]
)
