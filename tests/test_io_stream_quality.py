"""Sources, sinks, quality checks, live streams and plan shapes."""

from __future__ import annotations

import datetime as dt
import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators import cleaning, marts, quality, reports
from aerolake.plans import jobs, warehouse
from aerolake.sources import files, sinks
from aerolake.streaming import live
from aerolake.streaming.publish import Publisher, publish, read_published

from .builders import airlines, airports, csv_rows, raw_rows
from .conftest import sf_dir


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_flight_csv_round_trip_keeps_text(spark, scratch):
    rows = csv_rows(
        spark,
        {"origin_city": 'São Paulo, "SP"', "dep_time": "830"},
        {"dest_city": "Zürich, Switzerland", "dep_time": None, "cancelled": None},
        {"origin": "atl ", "flight_num": None},
        {"origin": "atl ", "flight_num": None},
    )
    path = os.path.join(scratch, "csv")
    rows.write.options(**sinks.CSV_EXPORT_OPTIONS).csv(path)
    back = files.read_flights_csv(spark, path)
    assert back.schema == schemas.FLIGHT_CSV
    assert _bag(back) == _bag(rows)


def test_export_round_trip(spark, scratch):
    raw = cleaning.clean_flights(
        csv_rows(spark, {"origin_city": 'A "quoted", city'}, {"arr_delay": None, "origin_city": ""}, {"dest_city": None})
    )
    stg = cleaning.stage_flights(raw)
    fct = marts.fct_delays(stg, airlines(spark))
    status = sinks.export_csv(spark, {"stg_flights": stg, "fct_delays": fct}, scratch)
    assert [tuple(r) for r in status.collect()] == [("stg_flights", "ok", 3), ("fct_delays", "ok", 1)]
    assert _bag(sinks.read_csv_export(spark, f"{scratch}/stg_flights", stg.schema)) == _bag(stg)
    assert _bag(sinks.read_csv_export(spark, f"{scratch}/fct_delays", fct.schema)) == _bag(fct)
    text = "".join(open(os.path.join(scratch, "fct_delays", f)).read() for f in os.listdir(f"{scratch}/fct_delays") if f.endswith(".csv"))
    assert ".0," not in text.splitlines()[1].split("Alpha")[0][:12]


def test_failed_export_does_not_stop_the_rest(spark, scratch):
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("x"))
    ok = spark.range(2)
    status = {r.table_name: (r.status, r.rows) for r in sinks.export_csv(spark, {"bad": bad, "ok": ok}, scratch).collect()}
    assert status == {"bad": ("failed", None), "ok": ("ok", 2)}


def test_feed_json_arrays_and_lines(spark, scratch):
    # Made-up feed records for the test.
    records = [
        {"flight_date": "2025-03-01", "departure": {"iata": "ATL", "delay": 5.7}, "arrival": {"delay": 4}},
        {"flight_status": "landed", "departure": None, "airline": {"name": "", "iata": "sy"}},
        {},
    ]
    arrays = os.path.join(scratch, "arrays")
    os.makedirs(arrays)
    for i in range(2):
        with open(os.path.join(arrays, f"page{i}.json"), "w") as fh:
            json.dump(records, fh, indent=2)
    df = files.read_feed_json(spark, arrays)
    assert df.count() == 6
    assert sorted(r[0] for r in df.select("departure.delay").collect() if r[0]) == ["5.7", "5.7"]
    assert sorted(r[0] for r in df.select("arrival.delay").collect() if r[0]) == ["4", "4"]
    lines = os.path.join(scratch, "lines")
    os.makedirs(lines)
    with open(os.path.join(lines, "feed.jsonl"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records))
    assert _bag(files.read_feed_json(spark, lines, multi_line=False)) == _bag(files.read_feed_json(spark, os.path.join(arrays, "page0.json")))
    with pytest.raises(Exception):
        files.read_feed_json(spark, os.path.join(scratch, "missing")).count()
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "page.json"), "w") as fh:
        fh.write('[{"flight_date": "2025-03-01", "departure": {')  # deliberately truncated JSON for the test
    with pytest.raises(Exception):
        files.read_feed_json(spark, bad).count()


def test_pages_of_a_failed_pull_load_nothing(spark):
    rec = {"flight_date": "2025-03-01", "flight_status": "landed"}
    pages = spark.createDataFrame(
        [
            (1, 10, 0, dt.datetime(2025, 3, 1), [rec, rec], None),
            (2, 10, 1, dt.datetime(2025, 3, 1), [], None),
            (3, 11, 0, dt.datetime(2025, 3, 1), [rec], None),
            (4, 11, 1, dt.datetime(2025, 3, 1), None, {"code": "429", "message": "rate limited"}),
        ],
        schemas.FEED_PAGE,
    )
    failures = files.page_failures(pages)
    records = files.good_records(pages, failures)
    assert [(r.pull_id, r.page_num) for r in records.collect()] == [(10, 0), (10, 0)]
    assert [(r.pull_id, r.error_message) for r in failures.collect()] == [(11, "rate limited")]


def test_quality_report_finds_planted_nulls(spark):
    stg = cleaning.stage_flights(raw_rows(spark, {"carrier": None}, {"carrier": ""}, {"flight_num": None, "carrier": None}))
    tables = {
        "stg_flights": stg,
        "fct_delays": marts.fct_delays(stg, airlines(spark)),
        "mart_route_performance": marts.route_performance(stg, airports(spark)),
        "mart_congestion": marts.congestion(stg),
    }
    report = {(r.table_name, r.column_name): (r.failures, r.should_warn) for r in quality.quality_report(tables).collect()}
    assert len(report) == 10
    assert report[("stg_flights", "carrier_code")] == (2, True)
    assert report[("stg_flights", "flight_number")] == (1, True)
    assert report[("fct_delays", "carrier_code")] == (1, True)
    assert report[("mart_congestion", "dep_hour")] == (0, False)
    assert quality.null_violations(stg, "carrier_code").count() == 2
    with pytest.raises(quality.QualityCheckFailed):
        quality.enforce(quality.quality_report(tables), fail=True)


def test_loading_dimensions_twice_keeps_one_copy(spark, scratch):
    for name, df in (("airlines", airlines(spark)), ("airports", airports(spark))):
        df.write.options(**sinks.CSV_EXPORT_OPTIONS).csv(os.path.join(scratch, name))
    wh = warehouse.Warehouse(os.path.join(scratch, "wh"))
    for _ in range(2):
        dims = warehouse.load_dimensions(spark, f"{scratch}/airlines", f"{scratch}/airports", wh)
    assert _bag(dims["airports"]) == _bag(airports(spark))
    assert dims["airlines"].count() == 2


def _write_stream_file(spark, rows, folder):
    spark.createDataFrame(rows, schemas.FLIGHT_STREAM).write.mode("append").parquet(folder)


def _stream_row(received, flight_date, arr_delay, origin="ATL"):
    return (
        received, flight_date, "AA", "100", origin, "Atlanta, GA", "ORD", "Chicago, IL", "0830", 5, "1030",
        arr_delay, 0, 0, dt.datetime.combine(flight_date, dt.time(8, 30)), dt.datetime.combine(flight_date, dt.time(10, 30)),
    )


def test_stream_marts_equal_batch_across_restart(spark, scratch):
    history = raw_rows(spark, {"arr_delay": 30}, {"arr_delay": 5, "origin": "LHR"})
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    now = dt.datetime(2025, 8, 31, 12, 0)
    batches = [
        [_stream_row(now, dt.date(2025, 8, 31), 20), _stream_row(now, dt.date(2025, 8, 31), 20)],
        [_stream_row(now, dt.date(2024, 8, 30), 40, "JFK")],  # a year late
        [_stream_row(now, dt.date(2025, 8, 31), None)],
    ]
    partials = {m: live.history_partials(m, history, f"{work}/hist/{m}") for m in live.LIVE_MARTS}
    dims = (airlines(spark), airports(spark))

    def run():
        stream = live.read_flight_stream(spark, source, max_files_per_trigger=1)
        qs = [
            live.start_stream_mart(m, stream, partials[m], *dims, f"{work}/out/{m}", f"{work}/ck/{m}", live.AVAILABLE_NOW)
            for m in live.LIVE_MARTS
        ]
        qs.append(live.start_stream_ingest(stream, f"{work}/fact", f"{work}/ck/ingest", live.AVAILABLE_NOW))
        qs.append(live.start_live_count(stream, f"{work}/count", f"{work}/ck/count", live.AVAILABLE_NOW))
        for q in qs:
            q.awaitTermination()

    _write_stream_file(spark, batches[0], source)
    run()
    for b in batches[1:]:
        _write_stream_file(spark, b, source)
    run()
    run()  # a restart with nothing new changes nothing
    arrivals = cleaning.stream_rows_to_raw(spark.createDataFrame([r for b in batches for r in b], schemas.FLIGHT_STREAM))
    stg = cleaning.stage_flights(cleaning.combine_flights(history, arrivals))
    expected = {
        "fct_delays": marts.fct_delays(stg, dims[0]),
        "mart_route_performance": marts.route_performance(stg, dims[1]),
        "mart_congestion": marts.congestion(stg),
    }
    for m, df in expected.items():
        assert _bag(read_published(spark, f"{work}/out/{m}", m)) == _bag(df), m
    assert _bag(spark.read.parquet(f"{work}/fact")) == _bag(arrivals)
    assert read_published(spark, f"{work}/count", live.LIVE_COUNT).first().live_streamed_count == 4


def test_ring_of_versions_stays_bounded(spark, scratch):
    root = os.path.join(scratch, "ring")
    pub = Publisher(root, keep=3)
    for b in range(7):
        pub({"t": spark.range(b + 1)}, b)
        assert read_published(spark, root, "t").count() == b + 1
    assert len(os.listdir(os.path.join(root, "t", pub.run))) == 3
    assert len([f for f in os.listdir(os.path.join(root, "_commits", pub.run)) if f.startswith("slot")]) == 3


def test_a_new_run_takes_over_whatever_its_batch_ids(spark, scratch):
    root = os.path.join(scratch, "pub")
    Publisher(root)({"t": spark.range(2), "u": spark.range(1)}, 9)
    assert (read_published(spark, root, "t").count(), read_published(spark, root, "u").count()) == (2, 1)
    publish({"t": spark.range(5)}, root, 0)
    assert read_published(spark, root, "t").count() == 5
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "missing")


def test_readers_always_find_a_version_that_never_goes_back(spark, scratch):
    root = os.path.join(scratch, "busy")
    pub = Publisher(root, keep=10)
    pub({"t": spark.range(1)}, 0)
    done, seen, errors = threading.Event(), [], []

    def read():
        while not done.is_set():
            try:
                seen.append(read_published(spark, root, "t").count())
            except Exception as exc:
                errors.append(exc)

    reader = threading.Thread(target=read)
    reader.start()
    for b in range(1, 26):
        pub({"t": spark.range(b + 1)}, b)
    done.set()
    reader.join()
    assert not errors and len(seen) > 5 and seen == sorted(seen)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_broadcast_lookups_and_shuffle_once(spark):
    d = sf_dir("sf0.001")
    route = reports.route_report(marts.route_performance(jobs.staged(spark, d), jobs.table(spark, d, "airports")))
    plan = _plan(route)
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        fct = _plan(marts.fct_delays(jobs.staged(spark, d), jobs.table(spark, d, "airlines")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert fct.count("Exchange hashpartitioning") == 1
    read_schema = fct.split("ReadSchema: ")[1].splitlines()[0]
    assert "carrier_delay" in read_schema
    assert "dep_time" not in read_schema and "origin_city" not in read_schema, read_schema
    one_pass = _plan(marts.all_mart_partials(jobs.staged(spark, d)))
    assert one_pass.count("Exchange hashpartitioning") == 1 and one_pass.count("FileScan parquet") == 1
    for job in (jobs.congestion_grid, jobs.airline_delay_ranking, jobs.flatten_feed, jobs.hourly_profile, jobs.cause_share_long):
        assert "EvalPython" not in _plan(job(spark, d)), job.__name__


def test_hub_filter_reaches_the_scan(spark):
    d = sf_dir("sf0.001")
    df = reports.from_hubs(jobs.staged(spark, d), {"ATL", "LHR"})
    plan = _plan(df)
    assert "PushedFilters: [In(origin, [ATL,LHR])]" in plan


def test_one_query_keeps_all_marts_equal_to_batch(spark, scratch):
    history = raw_rows(spark, {"arr_delay": 30, "carrier": None}, {"arr_delay": 5, "origin": "LHR", "cancelled": 1})
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    now = dt.datetime(2025, 8, 31, 12, 0)
    first = [_stream_row(now, dt.date(2025, 8, 31), 20), _stream_row(now, dt.date(2025, 8, 31), 20)]
    later = [_stream_row(now, dt.date(2024, 1, 2), 90, "JFK"), _stream_row(now, dt.date(2025, 8, 31), None)]
    hist = live.history_all_partials(history, f"{work}/hist")
    dims = (airlines(spark), airports(spark))
    root = f"{work}/out"

    def run():
        stream = live.read_flight_stream(spark, source, max_files_per_trigger=1)
        live.start_stream_marts(stream, hist, *dims, root, f"{work}/ck", live.AVAILABLE_NOW).awaitTermination()

    _write_stream_file(spark, first, source)
    run()
    _write_stream_file(spark, later, source)
    run()
    arrivals = cleaning.stream_rows_to_raw(spark.createDataFrame(first + later, schemas.FLIGHT_STREAM))
    stg = cleaning.stage_flights(cleaning.combine_flights(history, arrivals))
    for m in live.LIVE_MARTS:
        expected = marts.finish(m, marts.partials(stg, m), *dims)
        assert _bag(read_published(spark, root, m)) == _bag(expected), m


def test_live_reports_follow_every_batch(spark, scratch):
    history = raw_rows(spark, {"arr_delay": 30})
    source, work = f"{scratch}/in", f"{scratch}/work"
    partials = live.history_partials("mart_congestion", history, f"{work}/hist")
    usual = spark.createDataFrame([(10, 0, 12.5), (None, None, 50.0)], "dep_hour int, day_of_week_num int, dep_delay_rate_pct double")
    profile = live.LiveReport("test_live_profile", lambda cells: reports.hourly_profile(cells.sparkSession, cells))
    lines = live.LiveReport("test_live_lines", lambda cells: sinks.to_json_records(cells), fmt="text")
    now, day = dt.datetime(2025, 8, 31, 12, 0), dt.date(2025, 8, 31)
    batches = [[_stream_row(now, day, 20)] * 2, [_stream_row(now, dt.date(2024, 1, 2), 90, "JFK"), _stream_row(now, day, 5, "LHR")]]
    seen = []
    for batch in batches:
        _write_stream_file(spark, batch, source)
        seen += batch
        stream = live.read_flight_stream(spark, source)
        for query in (
            live.start_stream_mart("mart_congestion", stream, partials, airlines(spark), airports(spark), f"{work}/out",
                                   f"{work}/ck/mart", live.AVAILABLE_NOW, [profile, lines]),
            live.start_hub_congestion(stream, usual, f"{work}/out", f"{work}/ck/hubs", live.AVAILABLE_NOW),
        ):
            query.awaitTermination()
        arrivals = cleaning.stream_rows_to_raw(spark.createDataFrame(seen, schemas.FLIGHT_STREAM))
        cells = marts.congestion(cleaning.stage_flights(cleaning.combine_flights(history, arrivals)))
        assert _bag(spark.table("test_live_profile")) == _bag(reports.hourly_profile(spark, cells))
        written = [json.loads(r.value) for r in spark.table("test_live_lines").collect()]
        assert sorted(map(repr, written)) == sorted(repr(r.asDict()) for r in cells.collect())
        hubs = spark.table(live.HUB_CONGESTION)
        assert hubs.agg({"flights": "sum"}).first()[0] == len(seen)
        staged = {(r.flight_date, r.origin_airport) for r in cleaning.stage_flights(arrivals).collect()}
        assert {(r.flight_date, r.origin_airport) for r in hubs.collect()} == staged


def test_hub_congestion_takes_the_usual_rate_null_safe(spark):
    cells = spark.createDataFrame(
        [(None, 7, None, "ATL", 3, 1), (dt.date(2025, 8, 31), None, 0, None, 1, 0), (dt.date(2025, 8, 31), 7, 0, "ATL", 2, 1)],
        "flight_date date, dep_hour int, day_of_week_num int, origin_airport string, flights long, delayed_flights long",
    )
    usual = spark.createDataFrame([(7, None, 50.0), (None, 0, 20.0)], "dep_hour int, day_of_week_num int, dep_delay_rate_pct double")
    got = {(r.flight_date is None, r.dep_hour): (r.dep_delay_rate_pct, r.usual_delay_rate_pct) for r in reports.hub_congestion(cells, usual).collect()}
    assert got == {(True, 7): (33.33, 50.0), (False, None): (0.0, 20.0), (False, 7): (50.0, None)}


def test_reports_read_a_stored_mart(spark, scratch):
    cells = marts.congestion(cleaning.stage_flights(raw_rows(spark, {}, {"dep_delay": 60})))
    cells.write.parquet(f"{scratch}/mart_congestion.parquet")
    grid = jobs.congestion_grid(spark, scratch)  # the folder holds no flights
    assert all("/mart_congestion.parquet/" in f for f in grid.inputFiles())
    assert grid.first().total_scheduled_flights == 2
