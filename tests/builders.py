"""Small hand-built inputs for operator tests; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt

from aerolake import schemas

RAW_DEFAULTS = {
    "flight_date": dt.date(2024, 1, 7),
    "carrier": "AA",
    "flight_num": "100",
    "origin": "ATL",
    "origin_city": "Atlanta, GA",
    "dest": "ORD",
    "dest_city": "Chicago, IL",
    "dep_time": "0830",
    "dep_delay": 0,
    "arr_time": "1030",
    "arr_delay": 0,
    "cancelled": 0,
    "diverted": 0,
    "carrier_delay": 0,
    "weather_delay": 0,
    "nas_delay": 0,
    "security_delay": 0,
    "late_aircraft_delay": 0,
    "dep_timestamp": None,
    "arr_timestamp": None,
}


def raw_rows(spark, *overrides: dict):
    """raw_flights rows: defaults with per-row overrides."""
    rows = [tuple({**RAW_DEFAULTS, **o}[c] for c in schemas.RAW_COLUMNS) for o in overrides]
    return spark.createDataFrame(rows, schemas.RAW_FLIGHTS)


def csv_rows(spark, *overrides: dict):
    """Flight CSV rows (18 columns) as read from a drop."""
    cols = schemas.FLIGHT_CSV.fieldNames()
    rows = [tuple({**RAW_DEFAULTS, **o}[c] for c in cols) for o in overrides]
    return spark.createDataFrame(rows, schemas.FLIGHT_CSV)


def feed_rows(spark, records: list[dict]):
    """Feed records from dicts shaped like the JSON feed."""
    return spark.createDataFrame(records, schemas.FEED_RECORD)


def airlines(spark, rows=(("AA", "Alpha Air"), ("BB", None))):
    return spark.createDataFrame(list(rows), schemas.AIRLINES)


def airports(spark, rows=None):
    rows = rows or [
        ("ATL", "Atlanta Intl", "Atlanta", "GA", "US", 33.6, -84.4),
        ("ORD", "O'Hare", "Chicago", "IL", "US", 41.9, -87.9),
        ("LAS", "Harry Reid", "Las Vegas", "NV", "US", 0.0, -115.1),
        ("LHR", "Heathrow", "London", None, "GB", 51.5, -0.5),
        ("JFK", "Kennedy", "New York", "NY", "US", None, -73.8),
    ]
    return spark.createDataFrame(rows, schemas.AIRPORTS)
