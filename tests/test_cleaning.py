"""Cleaning rules on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerolake.operators import cleaning
from aerolake.operators.marts import time_buckets

from .builders import csv_rows, feed_rows, raw_rows


def test_clock_padding_and_hour(spark):
    df = cleaning.clean_flights(csv_rows(spark, {"dep_time": "830"}, {"dep_time": "5"}, {"dep_time": None}))
    staged = time_buckets(cleaning.stage_flights(df))
    got = [(r.scheduled_dep_time, r.dep_hour) for r in staged.collect()]
    assert got == [("0830", 8), ("0005", 0), (None, 0)]


def test_padding_is_idempotent(spark):
    once = cleaning.pad_clock_times(csv_rows(spark, {"dep_time": "5", "arr_time": "0"}))
    twice = cleaning.pad_clock_times(once)
    assert once.collect() == twice.collect() == once.select("*").collect()
    assert once.first().arr_time == "0000"


def test_timestamps_are_wall_clock_on_the_flight_date(spark):
    df = cleaning.clean_flights(
        csv_rows(
            spark,
            {"dep_time": "2330", "arr_time": "0115"},
            {"dep_time": "2400", "arr_time": None},
            {"dep_time": "1275", "arr_time": "12a4"},
        )
    )
    rows = df.select("dep_timestamp", "arr_timestamp").collect()
    assert rows[0] == (dt.datetime(2024, 1, 7, 23, 30), dt.datetime(2024, 1, 7, 1, 15))
    assert rows[1] == (None, None)
    assert rows[2] == (None, None)


def test_cause_nulls_fill_but_delays_stay_null(spark):
    df = cleaning.clean_flights(csv_rows(spark, {"carrier_delay": None, "nas_delay": None, "arr_delay": None}))
    r = df.first()
    assert (r.carrier_delay, r.nas_delay, r.arr_delay) == (0, 0, None)


def test_empty_feed_record_takes_every_default(spark):
    r = cleaning.flatten_feed(feed_rows(spark, [{}])).first()
    assert (r.carrier, r.flight_num, r.origin, r.dest) == ("UA", "000", "ATL", "ORD")
    assert (r.origin_city, r.dest_city) == ("ATL Hub Airport", "ORD Destination Airport")
    assert (r.dep_time, r.arr_time, r.dep_delay, r.arr_delay, r.cancelled, r.diverted) == ("0000", "0000", 0, 0, 0, 0)
    assert (r.flight_date, r.dep_timestamp, r.arr_timestamp) == (None, None, None)
    assert (r.carrier_delay, r.late_aircraft_delay) == (0, 0)


def test_carrier_code_rules(spark):
    recs = [
        {"airline": {"iata": "", "name": "lufthansa"}},
        {"airline": {"iata": "sy", "name": "x"}},
        {"airline": None},
        {"airline": {"iata": " q", "name": None}},
        {"airline": {"iata": "U", "name": None}},
    ]
    got = [r[0] for r in feed_rows(spark, recs).select(cleaning.normalize_carrier(F.col("airline"))).collect()]
    assert got == ["LU", "SY", "UA", " Q", "U"]


def test_schedule_split_drops_the_offset(spark):
    recs = [
        {"departure": {"scheduled": "2024-01-07T08:30:00+05:30"}, "arrival": {"scheduled": "2024-01-07T23:05:00-04:00"}},
        {"departure": {"scheduled": "2024-01-07"}, "arrival": {"scheduled": ""}},
    ]
    rows = cleaning.flatten_feed(feed_rows(spark, recs)).select("dep_time", "dep_timestamp", "arr_time", "arr_timestamp").collect()
    assert rows[0] == ("0830", dt.datetime(2024, 1, 7, 8, 30), "2305", dt.datetime(2024, 1, 7, 23, 5))
    assert rows[1] == ("0000", None, "0000", None)


def test_delay_text_truncates_toward_zero(spark):
    texts = [None, "4", "5.7", "-5.7", "-3", "n/a", ""]
    recs = [{"departure": {"delay": t}} for t in texts]
    got = [r[0] for r in feed_rows(spark, recs).select(cleaning.default_delay(F.col("departure.delay"))).collect()]
    assert got == [0, 4, 5, -5, -3, 0, 0]


def test_status_match_is_exact(spark):
    recs = [{"flight_status": s} for s in ("cancelled", "Cancelled", "diverted", "DIVERTED", " landed", None)]
    rows = cleaning.flatten_feed(feed_rows(spark, recs)).select("cancelled", "diverted").collect()
    assert [tuple(r) for r in rows] == [(1, 0), (0, 0), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_city_defaults_only_when_null(spark):
    recs = [{"departure": {"airport": "", "iata": "LHR"}, "arrival": {"airport": None, "iata": ""}}]
    r = cleaning.flatten_feed(feed_rows(spark, recs)).first()
    assert (r.origin, r.origin_city, r.dest, r.dest_city) == ("LHR", "", "ORD", "ORD Destination Airport")


def test_attribution_splits_by_truncated_shares(spark):
    df = cleaning.attribute_delay(raw_rows(spark, {"arr_delay": 15}, {"arr_delay": 16}, {"arr_delay": 25}, {"arr_delay": None}))
    got = [tuple(r) for r in df.select(*[f"{c}_delay" for c in ("carrier", "weather", "nas", "security", "late_aircraft")]).collect()]
    assert got == [(0, 0, 0, 0, 0), (4, 1, 4, 0, 7), (7, 2, 6, 0, 10), (0, 0, 0, 0, 0)]


def test_attribution_adds_up_to_the_delay(spark):
    base = spark.range(16, 5000).select(F.col("id").cast("int").alias("arr_delay"))
    out = cleaning.attribute_delay(base)
    total = sum(F.col(f"{c}_delay") for c in ("weather", "nas", "security", "late_aircraft")) + F.col("carrier_delay")
    assert out.where(total != F.col("arr_delay")).count() == 0


def test_backfill_rounds_and_keeps_real_shares(spark):
    df = raw_rows(spark, {"arr_delay": 25}, {"arr_delay": 25, "carrier_delay": 1}, {"arr_delay": 10, "security_delay": 3})
    once = cleaning.backfill_delay_causes(df)
    causes = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
    got = [tuple(r) for r in once.select(*causes).collect()]
    assert got == [(8, 3, 6, 0, 9), (1, 0, 0, 0, 0), (0, 0, 0, 3, 0)]
    assert cleaning.backfill_delay_causes(once).collect() == once.collect()


def test_self_routes_are_repaired_once(spark):
    df = raw_rows(spark, {"origin": "ATL", "dest": "ATL"}, {"origin": "LHR", "dest": "LHR"}, {"origin": "atl", "dest": "ATL"}, {"origin": None, "dest": None})
    once = cleaning.repair_self_routes(df)
    assert [(r.origin, r.dest) for r in once.collect()] == [("ATL", "LHR"), ("LHR", "DXB"), ("atl", "ATL"), (None, None)]
    assert cleaning.repair_self_routes(once).collect() == once.collect()
    assert once.first().dest_city == "Chicago, IL"


def test_staging_flags_are_true_only_for_one(spark):
    df = cleaning.stage_flights(raw_rows(spark, {"cancelled": None}, {"cancelled": 2}, {"cancelled": 1, "diverted": 1}))
    assert [(r.is_cancelled, r.is_diverted) for r in df.collect()] == [(False, False), (False, False), (True, True)]


def test_weekday_of_a_known_sunday_and_of_a_null_date(spark):
    staged = cleaning.stage_flights(raw_rows(spark, {"dep_time": None}, {"flight_date": None}))
    rows = time_buckets(staged).select("dep_hour", "day_of_week", "day_of_week_num").collect()
    assert [tuple(r) for r in rows] == [(0, "Sunday", 0), (8, None, None)]


def test_combine_keeps_every_copy(spark):
    a = raw_rows(spark, {"flight_num": "1"}, {"flight_num": "1"})
    b = raw_rows(spark, {"flight_num": "1"})
    assert cleaning.combine_flights(a, b).count() == 3


def test_clock_text_is_never_cut(spark):
    from aerolake.functions.clock import hhmm_on_date, pad_hhmm

    rows = spark.createDataFrame([("12345",), ("08:30",), ("830",), ("",), (None,)], "t string")
    got = rows.select(pad_hhmm(F.col("t")), hhmm_on_date(F.lit("2025-03-01").cast("date"), F.col("t")).cast("string")).collect()
    assert [tuple(r) for r in got] == [
        ("12345", None), ("08:30", None), ("0830", "2025-03-01 08:30:00"), ("0000", "2025-03-01 00:00:00"), (None, None),
    ]
