"""Mart definitions and report shapes on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.functions.numeric import pct, round_half_away
from aerolake.operators import cleaning, marts, reports

from .builders import airlines, airports, raw_rows


def staged(spark, *rows):
    return cleaning.stage_flights(raw_rows(spark, *rows))


def test_rounding_matches_published_rates(spark):
    df = spark.createDataFrame([(1188, 6214), (23, 4000), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(round_half_away(pct(F.col("a"), F.col("b")), 2)).collect()]
    assert got == [19.12, 0.57, 0.0]


def test_route_rates_count_diverted_and_cancelled_as_specified(spark):
    stg = staged(
        spark,
        {"arr_delay": 15},
        {"arr_delay": 16},
        {"diverted": 1, "arr_delay": 0},
        {"cancelled": 1, "arr_delay": 0},
    )
    r = marts.route_performance(stg, airports(spark)).first()
    assert (r.on_time_arrival_pct, r.cancellation_rate_pct, r.avg_arr_delay) == (33.33, 25.0, 7.75)
    assert (r.origin_airport_name, r.dest_city) == ("Atlanta Intl", "Chicago")


def test_fully_cancelled_route_is_null_in_mart_and_100_in_report(spark):
    stg = staged(spark, {"cancelled": 1}, {"cancelled": 1})
    mart = marts.route_performance(stg, airports(spark))
    assert mart.first().on_time_arrival_pct is None
    assert reports.route_report(mart).first().on_time_arrival_pct == 100.0


def test_fct_without_late_arrivals_has_zero_totals_and_null_means(spark):
    r = marts.fct_delays(staged(spark, {"arr_delay": 15}, {"arr_delay": None}), airlines(spark)).first()
    assert (r.total_carrier_delay_mins, r.avg_carrier_delay_mins, r.delayed_arr_flights_count) == (0, None, 0)
    assert (r.avg_arr_delay_mins, r.airline_name) == (15.0, "Alpha Air")


def test_unknown_or_unnamed_carrier_shows_its_code(spark):
    stg = staged(spark, {"carrier": "ZZ"}, {"carrier": "BB"}, {"carrier": None})
    names = {r.carrier_code: r.airline_name for r in marts.fct_delays(stg, airlines(spark)).collect()}
    assert names == {"ZZ": "ZZ", "BB": "BB", None: None}


def test_congestion_drops_cancelled_and_counts_hour_24(spark):
    stg = staged(spark, {"dep_time": "2400", "dep_delay": 20}, {"cancelled": 1}, {"dep_delay": 16}, {"dep_delay": 5})
    rows = {(r.dep_hour, r.day_of_week): r for r in marts.congestion(stg).collect()}
    assert rows[(24, "Sunday")].total_scheduled_flights == 1
    cell = rows[(8, "Sunday")]
    assert (cell.total_scheduled_flights, cell.delayed_flights, cell.dep_delay_rate_pct, cell.avg_dep_delay_mins) == (2, 1, 50.0, 10.5)


def test_mart_totals_reconcile_with_input(spark):
    rows = [{"origin": o, "dest": d, "cancelled": c, "arr_delay": a} for o, d, c, a in
            [("ATL", "ORD", 0, 20), ("ATL", "ORD", 1, 0), ("ORD", "ATL", 0, None), (None, "LHR", 0, 3)]]
    stg = staged(spark, *rows, *rows)
    n = stg.count()
    assert marts.fct_delays(stg, airlines(spark)).agg(F.sum("total_flights")).first()[0] == n
    assert marts.route_performance(stg, airports(spark)).agg(F.sum("total_flights")).first()[0] == n
    operated = marts.operated_flights(stg).count()
    assert marts.congestion(stg).agg(F.sum("total_scheduled_flights")).first()[0] == operated
    again = marts.route_performance(stg.repartition(7), airports(spark))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, marts.route_performance(stg, airports(spark)).collect()))


def test_mean_of_daily_means_differs_from_flight_weighted_mean(spark):
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    stg = staged(spark, {"flight_date": d1, "arr_delay": 30}, *[{"flight_date": d2, "arr_delay": 10}] * 3)
    fct = marts.fct_delays(stg, airlines(spark))
    assert reports.delays_by_carrier(fct).first().avg_delay == 20.0
    assert reports.airline_delay_ranking(stg, airlines(spark)).first().avg_arr_delay == 15.0


def test_network_summary_of_nothing_is_zeros(spark):
    fct = marts.fct_delays(staged(spark, {}).where(F.lit(False)), airlines(spark))
    r = reports.network_summary(fct).first()
    assert tuple(r) == (0, 0, 0.0, 0.0, 0.0, 0.0, 0)


def test_cause_shares(spark):
    carriers = spark.createDataFrame(
        [("A", 3, 1.0, 1, 1, 1, 0, 0), ("B", 1, 0.0, 0, 0, 0, 0, 0)],
        "airline_name string, flights long, avg_delay double, carrier long, weather long, nas long, security long, late_aircraft long",
    )
    got = {r.airline_name: tuple(r)[1:] for r in reports.cause_breakdown(carriers).collect()}
    assert got == {"A": (33.3, 33.3, 33.3, 0.0, 0.0), "B": (0.0, 0.0, 0.0, 0.0, 0.0)}


def test_cause_share_long_adds_to_100(spark):
    stg = staged(spark, {"carrier_delay": 5, "nas_delay": 15}, {"carrier": "BB"})
    rows = reports.cause_share_long(stg, airlines(spark)).collect()
    alpha = [r for r in rows if r.airline_name == "Alpha Air"]
    assert [r.cause for r in alpha] == [f"{c}_delay_mins" for c in ("carrier", "weather", "nas", "security", "late_aircraft")]
    assert sum(r.pct_of_airline for r in alpha) == pytest.approx(100.0)
    assert all(r.pct_of_airline is None for r in rows if r.airline_name == "BB")


def test_hub_filters_use_origin_only(spark):
    stg = staged(spark, {"origin": "ATL"}, {"origin": "ORD", "dest": "ATL"}, {"origin": "LHR", "carrier": "BB"})
    got = {r.airline_name: r.flights for r in reports.hub_drilldown(stg, airlines(spark), {"ATL", "LHR"}).collect()}
    assert got == {"Alpha Air": 1, "BB": 1}
    assert reports.hub_drilldown(stg, airlines(spark), set()).count() == 0
    assert reports.hub_drilldown(stg, airlines(spark), [None, "ATL"]).first().flights == 1


def test_weighted_kpis(spark):
    report = spark.createDataFrame(
        [("ATL", "ORD", 100, 90.0, 10.0), ("ORD", "ATL", 300, 70.0, 20.0)],
        "origin_airport string, dest_airport string, total_flights long, on_time_arrival_pct double, avg_arr_delay double",
    )
    r = reports.regional_kpis(report).first()
    assert tuple(r) == (400, 17.5, 75.0, 16.1, 3.0)
    empty = reports.regional_kpis(report, "APAC").first()
    assert tuple(empty) == (0, 0.0, 100.0, 0.0, 0.0)


def test_hourly_profile(spark):
    cong = spark.createDataFrame(
        [(8, "Monday", 1, 10, 10.0), (8, "Tuesday", 2, 90, 30.0), (24, "Monday", 1, 5, 1.0)],
        "dep_hour int, day_of_week string, day_of_week_num int, total_scheduled_flights long, dep_delay_rate_pct double",
    )
    rows = reports.hourly_profile(spark, cong).collect()
    assert len(rows) == 24
    assert tuple(rows[8]) == (8, "08:00", 100, 20.0)
    assert all(r.total_flights == 0 and r.avg_delay_rate_pct == 0.0 for r in rows if r.dep_hour != 8)


def test_bands_and_weights(spark):
    df = spark.createDataFrame([("A", "B", 74.99, 100), ("A", "C", 75.0, 90000), ("A", "D", 84.99, 200000), ("A", "E", 85.0, 1)],
                               "origin_airport string, dest_airport string, on_time_arrival_pct double, total_flights long")
    assert [r.on_time_band for r in reports.on_time_band(df).collect()] == ["poor", "warning", "warning", "good"]
    assert [r.route_weight for r in reports.route_weight(df).collect()] == [2.0, 5.0, 8.0, 2.0]


def test_region_membership(spark):
    df = spark.createDataFrame([("JFK", "LHR")], "origin_airport string, dest_airport string")
    assert [reports.filter_region(df, r).count() for r in ("ALL", "NA", "EU", "APAC", "MARS")] == [1, 1, 1, 0, 0]


def test_search_is_literal_and_case_insensitive(spark):
    df = spark.createDataFrame(
        [("LAX", "JFK", "Los Angeles, CA", None), ("ORD", "ATL", "Chicago, IL", "Atlanta, GA"), (None, None, None, None)],
        "origin_airport string, dest_airport string, origin_city string, dest_city string",
    )
    assert reports.search_routes(df, "%").count() == 0
    assert reports.search_routes(df, "").count() == 3
    assert [r.origin_airport for r in reports.search_routes(df, "atlanta").collect()] == ["ORD"]
    assert [r.origin_airport for r in reports.search_routes(df, "la").collect()] == ["LAX", "ORD"]


def test_map_layers_keep_zero_coordinates(spark):
    stg = staged(spark, {"origin": "LAS", "dest": "ATL"}, {"origin": "JFK", "dest": "ATL"}, {"origin": "XXX", "dest": "ORD"})
    mart = marts.route_performance(stg, airports(spark))
    mappable = {r.origin_airport for r in reports.mappable_routes(mart).collect()}
    assert mappable == {"LAS"}
    nodes = {r.iata_code: r.latitude for r in reports.airport_nodes(mart).collect()}
    assert nodes == {"LAS": 0.0, "ATL": 33.6, "ORD": 41.9}


def test_top_routes_break_ties_by_codes(spark):
    stg = staged(spark, *[{"origin": o, "dest": "ORD"} for o in ("LHR", "ATL", "JFK", "JFK")])
    top = reports.top_routes(marts.route_performance(stg, airports(spark)), 2).collect()
    assert [(r.origin_airport, r.route) for r in top] == [("JFK", "JFK ➔ ORD"), ("ATL", "ATL ➔ ORD")]


def test_one_pass_partials_equal_per_mart_partials(spark):
    rows = [
        {"origin": None, "carrier": None, "flight_date": None, "dep_time": None, "cancelled": 1},
        {"origin": "ATL", "carrier": "AA", "arr_delay": 40, "carrier_delay": 12},
        {"origin": "ATL", "carrier": "AA", "arr_delay": 40, "carrier_delay": 12},
        {"dep_time": "2400", "dep_delay": 30, "cancelled": 1},
    ]
    stg = staged(spark, *rows)
    one_pass = marts.all_mart_partials(stg)
    for mart in marts.MART_KEYS:
        expected = marts.finish(mart, marts.partials(stg, mart), airlines(spark), airports(spark))
        got = marts.finish(mart, marts.mart_partials_of(one_pass, mart), airlines(spark), airports(spark))
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect())), mart
    cong = marts.congestion(stg).collect()
    assert all(r.total_scheduled_flights > 0 for r in cong)


def test_airlines_are_ranked_by_flight_weighted_delay(spark):
    stg = staged(
        spark, {"arr_delay": 10}, {"arr_delay": 40}, {"carrier": "BB", "arr_delay": 30}, {"carrier": "ZZ", "arr_delay": None}
    )
    rows = [tuple(r) for r in reports.airline_delay_ranking(stg, airlines(spark)).collect()]
    assert rows == [("BB", 1, 30.0), ("Alpha Air", 2, 25.0), ("ZZ", 1, None)]
