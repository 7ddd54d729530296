"""Live marts under corrections: late, early, repeated and withdrawn ones, across restarts."""

from __future__ import annotations

import datetime as dt

from aerolake import schemas
from aerolake.operators import cleaning, marts
from aerolake.streaming import corrections, live
from aerolake.streaming.publish import read_published

from .builders import RAW_DEFAULTS, airlines, airports, raw_rows

MONDAY, TUESDAY = dt.datetime(2025, 8, 4, 9), dt.datetime(2025, 8, 5, 9)


def _arrival(received, num, **values):
    row = {**RAW_DEFAULTS, "received_at": received, "flight_num": num, **values}
    return tuple(row[c] for c in schemas.FLIGHT_STREAM.fieldNames())


def _fix(i, received, num, withdrawn=False, dep=0, arr=0, carrier="AA"):
    return (i, received + dt.timedelta(hours=1), received, carrier, num, withdrawn, dep, arr, 0, 0)


def test_corrected_marts_equal_a_batch_build(spark, scratch):
    hist = raw_rows(spark, {"arr_delay": 30}, {"carrier": "BB"})
    history = live.history_all_partials(hist, f"{scratch}/history")
    # Rows made up for the test; each batch has arrivals and corrections.
    batches = [
        ([_arrival(MONDAY, "1", arr_delay=50), _arrival(MONDAY, "1", arr_delay=50), _arrival(MONDAY, None, carrier=None)],
         [_fix(7, TUESDAY, "2", arr=99), _fix(1, MONDAY, "9", True)]),
        ([_arrival(TUESDAY, "2", arr_delay=5), _arrival(TUESDAY, "3", carrier="CC", origin="JFK")],
         [_fix(3, MONDAY, "1", dep=20, arr=16), _fix(2, MONDAY, "1", True), _fix(4, MONDAY, None, None, arr=None, carrier=None)]),
        ([], [_fix(9, TUESDAY, "3", True, carrier="CC")]),
    ]
    for arrivals, fixes in batches:
        spark.createDataFrame(arrivals, schemas.FLIGHT_STREAM).write.mode("append").parquet(f"{scratch}/arrivals")
        spark.createDataFrame(fixes, schemas.FLIGHT_CORRECTIONS).write.mode("append").parquet(f"{scratch}/fixes")
        query = corrections.start_corrected_marts(
            live.read_flight_stream(spark, f"{scratch}/arrivals"), corrections.read_corrections(spark, f"{scratch}/fixes"),
            history, airlines(spark), airports(spark), f"{scratch}/out", f"{scratch}/checkpoint", live.AVAILABLE_NOW,
        )
        query.awaitTermination()

    left = [
        _arrival(MONDAY, "1", dep_delay=20, arr_delay=16),
        _arrival(MONDAY, "1", dep_delay=20, arr_delay=16),
        _arrival(MONDAY, None, carrier=None, arr_delay=None),
        _arrival(TUESDAY, "2", arr_delay=99),
    ]
    raw = hist.unionByName(cleaning.stream_rows_to_raw(spark.createDataFrame(left, schemas.FLIGHT_STREAM)))
    stg = cleaning.stage_flights(raw)
    wanted = {
        "fct_delays": marts.fct_delays(stg, airlines(spark)),
        "mart_route_performance": marts.route_performance(stg, airports(spark)),
        "mart_congestion": marts.congestion(stg),
    }
    for name, mart in wanted.items():
        found = read_published(spark, f"{scratch}/out", name).select(*mart.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, mart.collect())), name
