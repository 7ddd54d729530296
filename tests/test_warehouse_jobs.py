"""Whole-warehouse jobs on small landed inputs."""

from __future__ import annotations

import json
import os
import re
import threading
import time

import pytest
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.__main__ import REPORTS, main
from aerolake.operators import cleaning, quality
from aerolake.plans import jobs, warehouse
from aerolake.plans.dashboard import publish_dashboard
from aerolake.sources import files, sinks
from aerolake.streaming.publish import read_published

from .builders import airlines, airports, csv_rows, raw_rows
from .conftest import sf_dir


def _land(spark, root):
    flights = csv_rows(
        spark,
        {"origin": "ATL", "dest": "ATL", "arr_delay": 25},
        {"origin": "LHR", "dest": "LHR", "cancelled": 1},
        {"carrier": None, "dep_time": "905"},
        {"carrier": None, "dep_time": "905"},
    )
    flights.write.options(**sinks.CSV_EXPORT_OPTIONS).csv(f"{root}/flights")
    airlines(spark).write.options(**sinks.CSV_EXPORT_OPTIONS).csv(f"{root}/airlines")
    airports(spark).write.options(**sinks.CSV_EXPORT_OPTIONS).csv(f"{root}/airports")
    # Made-up feed records for the test.
    feed = [
        {"flight_date": "2025-03-01", "flight_status": "landed", "departure": {"iata": "JFK", "scheduled": "2025-03-01T07:05:00+00:00"},
         "arrival": {"iata": "JFK", "delay": "31.9"}, "airline": {"iata": "", "name": "alpha air"}, "flight": {"number": "12"}},
        {},
    ]
    os.makedirs(f"{root}/feed")
    with open(f"{root}/feed/page.json", "w") as fh:
        json.dump(feed, fh, indent=2)
    return warehouse.WarehouseInputs(f"{root}/feed", f"{root}/flights", f"{root}/airlines", f"{root}/airports")


def test_refresh_builds_checks_and_exports(spark, scratch):
    inputs = _land(spark, f"{scratch}/in")
    wh = warehouse.Warehouse(f"{scratch}/wh")
    counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, inputs, wh, f"{scratch}/out").collect()}
    assert counts["raw_flights"] == counts["stg_flights"] == 6
    assert counts["airlines"] == 2 and counts["airports"] == 5
    raw = {(r.origin, r.dest, r.carrier) for r in spark.table("raw_flights").collect()}
    assert ("ATL", "LHR", "AA") in raw and ("LHR", "DXB", "AA") in raw and ("JFK", "LHR", "AL") in raw
    assert sorted(os.listdir(f"{scratch}/out")) == sorted(
        ["stg_flights", "fct_delays", "mart_route_performance", "mart_congestion", "airlines", "airports"]
    )
    staged = spark.table("stg_flights")
    files_of = {t: [f for f in os.listdir(f"{scratch}/out/{t}") if f.startswith("part-")] for t in ("stg_flights", "fct_delays")}
    assert all(f.endswith(".csv.gz") for f in files_of["stg_flights"]) and all(f.endswith(".csv") for f in files_of["fct_delays"])
    exported = sinks.read_csv_export(spark, f"{scratch}/out/stg_flights", staged.schema)
    assert sorted(map(repr, exported.collect())) == sorted(map(repr, staged.collect()))
    first = {t: sorted(map(repr, spark.table(t).collect())) for t in ("raw_flights", *warehouse.MART_TABLES)}
    warehouse.refresh_warehouse(spark, inputs, wh)
    again = {t: sorted(map(repr, spark.table(t).collect())) for t in first}
    assert again == first
    with pytest.raises(quality.QualityCheckFailed):
        warehouse.refresh_warehouse(spark, inputs, wh, fail_on_check=True)


def test_partitioned_raw_flights(spark, scratch):
    inputs = _land(spark, f"{scratch}/in")
    wh = warehouse.Warehouse(f"{scratch}/wh")
    counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, inputs, wh, raw_partition_by=["flight_date"]).collect()}
    assert counts["raw_flights"] == 6
    assert any("/flight_date=" in f for f in spark.table("raw_flights").inputFiles())


def test_missing_feed_fails_the_load(spark, scratch):
    inputs = _land(spark, f"{scratch}/in")
    broken = warehouse.WarehouseInputs(f"{scratch}/in/nowhere", inputs.history_csv, inputs.airlines_csv, inputs.airports_csv)
    with pytest.raises(Exception):
        warehouse.refresh_warehouse(spark, broken, warehouse.Warehouse(f"{scratch}/wh"))


def test_daily_refresh_reports_rules_and_replaces(spark, scratch):
    inputs = _land(spark, f"{scratch}/in")
    wh = warehouse.Warehouse(f"{scratch}/wh")
    args = (spark, inputs.history_csv, airlines(spark), airports(spark), f"{scratch}/clean", wh)
    report = {(r.table_name, r.column_name): r.failures for r in warehouse.daily_csv_refresh(*args).collect()}
    assert report[("stg_flights", "carrier_code")] == 2 and report[("fct_delays", "carrier_code")] == 1
    warehouse.daily_csv_refresh(*args)
    assert spark.read.parquet(f"{scratch}/clean").count() == 4
    assert spark.table("stg_flights").count() == 4


def test_retries_then_gives_up(spark):
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("transient")
        return spark.range(1)

    assert warehouse.with_retries(flaky, retries=2, wait_seconds=0).count() == 1
    calls.clear()
    with pytest.raises(RuntimeError):
        warehouse.with_retries(lambda: (_ for _ in ()).throw(RuntimeError("down")), retries=1, wait_seconds=0)


def test_command_line_runs_the_refresh_and_daily_jobs(spark, scratch):
    inputs = _land(spark, f"{scratch}/in")
    args = ["--history", inputs.history_csv, "--airlines", inputs.airlines_csv, "--airports", inputs.airports_csv]
    assert main(["refresh", "--feed", inputs.feed_json, *args, "--warehouse", f"{scratch}/wh", "--export", f"{scratch}/out"]) == 0
    assert spark.table("raw_flights").count() == 6
    assert os.path.isdir(f"{scratch}/out/fct_delays")
    assert main(["daily", *args, "--cleaned", f"{scratch}/clean", "--warehouse", f"{scratch}/wh2"]) == 0
    assert spark.read.parquet(f"{scratch}/clean").count() == 4


def test_command_line_writes_a_report(spark, scratch):
    assert "top_routes" in REPORTS and "table" not in REPORTS
    out = f"{scratch}/top"
    assert main(["report", "top_routes", "--tables", sf_dir("sf0.001"), "--out", out]) == 0
    rows = [json.loads(line) for f in os.listdir(out) if f.endswith(".json") for line in open(os.path.join(out, f))]
    assert len(rows) == 25 and set(rows[0]) >= {"route", "total_flights", "on_time_arrival_pct"}


def test_observed_staging_nulls_equal_a_scan(spark, scratch):
    inputs = _land(spark, f"{scratch}/in")
    history = cleaning.clean_flights(files.read_flights_csv(spark, inputs.history_csv))
    known: dict = {}
    raw, rows = warehouse.load_feed_warehouse(spark, inputs.feed_json, history, warehouse.Warehouse(f"{scratch}/wh"), observed=known)
    stg = cleaning.stage_flights(raw)
    scanned = {
        ("stg_flights", r.column_name): r.failures
        for r in quality.quality_report({"stg_flights": stg}, {"stg_flights": quality.DEFAULT_RULES["stg_flights"]}).collect()
    }
    assert known == scanned and known[("stg_flights", "carrier_code")] == 2 and rows == 6


def test_command_line_live_job(spark, scratch):
    src = sf_dir("sf0.001")
    for t in ("flight_records", "airlines", "airports"):
        spark.read.parquet(f"{src}/{t}.parquet").write.options(**sinks.CSV_EXPORT_OPTIONS).csv(f"{scratch}/{t}")
    spark.read.parquet(f"{src}/flight_stream.parquet").write.parquet(f"{scratch}/arrivals")
    args = ["live", "--arrivals", f"{scratch}/arrivals", "--history", f"{scratch}/flight_records",
            "--airlines", f"{scratch}/airlines", "--airports", f"{scratch}/airports", "--out", f"{scratch}/live"]
    runner = threading.Thread(target=main, args=(args,), daemon=True)
    runner.start()
    deadline = time.time() + 180
    while time.time() < deadline:
        time.sleep(2)
        active = spark.streams.active
        if len(active) == 3 and all(q.lastProgress is not None and not q.status["isDataAvailable"] for q in active):
            break
    for q in spark.streams.active:
        q.stop()
    runner.join(60)
    arrivals = spark.read.parquet(f"{scratch}/arrivals").count()
    assert spark.read.parquet(f"{scratch}/live/fact").count() == arrivals
    assert read_published(spark, f"{scratch}/live/count", "live_count").first().live_streamed_count == arrivals
    fct = read_published(spark, f"{scratch}/live/marts", "fct_delays")
    assert fct.agg({"total_flights": "sum"}).first()[0] == arrivals + spark.read.parquet(f"{src}/flight_records.parquet").count()


def test_unmatched_codes_compare_exact_text(spark):
    flights = raw_rows(
        spark,
        {"carrier": "aa"},
        {"carrier": "BB", "dest": "XXX"},
        {"carrier": "BB", "origin": "XXX", "dest": "XXX"},
        {"carrier": None, "origin": None, "dest": "ATL "},
    )
    found = quality.unmatched_codes(cleaning.stage_flights(flights), airlines(spark), airports(spark))
    assert {tuple(r) for r in found.collect()} == {("airlines", "aa", 1), ("airports", "XXX", 2), ("airports", "ATL ", 1)}


def _page(pull, number, records, error=None):
    """A made-up API page."""
    return {"pull_id": pull, "page_num": number, "data": records, "error": error}


def test_pulls_load_once_and_failed_ones_stay_out(spark, scratch):
    record = {"flight_date": "2025-03-01", "departure": {"iata": "JFK"}, "arrival": {"iata": "JFK"}}
    failed = {"code": "rate_limit", "message": "too many requests"}
    schema = schemas.FEED_PAGE
    first = [_page(1, 1, [record, record]), _page(1, 2, [record]), _page(2, 1, [record]), _page(2, 2, None, failed)]
    later = [*first, _page(3, 1, [record])]
    wh = warehouse.Warehouse(f"{scratch}/wh")
    warehouse.store_flights(raw_rows(spark, {}), wh)
    for pages, rows in ((first, 4), (first, 4), (later, 5)):
        built = warehouse.load_pulls(spark, spark.createDataFrame(pages, schema), airlines(spark), airports(spark), wh)
        raw = spark.table("raw_flights")
        assert raw.count() == rows and raw.where("origin = dest").count() == 0
        assert built["mart_route_performance"].agg({"total_flights": "sum"}).first()[0] == rows
        assert [r.error_message for r in spark.table("failed_feed_pulls").collect()] == ["too many requests"]


def test_records_are_read_in_one_scan_of_the_pages(spark, scratch):
    record = {"flight_date": "2025-03-01"}
    pages = [_page(1, 1, [record, record]), _page(2, 1, [record]), _page(2, 2, None, {"code": "x", "message": "made up"})]
    spark.createDataFrame(pages, schemas.FEED_PAGE).write.parquet(f"{scratch}/feed_pages.parquet")
    records = jobs.read_feed_pages(spark, scratch)
    assert [(r.pull_id, r.page_num) for r in records.collect()] == [(1, 1), (1, 1)]
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^\]]*data#", plan)) == 1


def test_dashboard_documents_replace_earlier_ones(spark, scratch):
    wh = warehouse.Warehouse(f"{scratch}/wh")
    for n in (3, 2):
        raw = raw_rows(spark, *[{"carrier": "AA"}] * n, {"carrier": "ZZ", "origin": "JFK", "dest": "Ünï"})
        built = warehouse.build_marts(raw, airlines(spark), airports(spark), wh)
        records = publish_dashboard({t: built[t] for t in warehouse.MART_TABLES}, wh).collect()
        documents = {r.document: json.loads(r.value) for r in spark.table("dashboard_documents").collect()}
        assert documents["summary"]["total_flights"] == n + 1
        assert [r["flights"] for r in documents["delays_by_carrier"]] == [n, 1]
        assert [r["total_flights"] for r in documents["route_performance"]] == [n, 1]
        assert documents["route_performance"][1]["dest_airport"] == "Ünï"
        for name, content in documents.items():
            listed = sorted((r.position, r.record) for r in records if r.document == name)
            assert [p for p, _ in listed] == list(range(1, len(listed) + 1))
            assert [json.loads(r) for _, r in listed] == (content if isinstance(content, list) else [content])


def test_added_flights_survive_a_refresh(spark, scratch, monkeypatch):
    inputs = _land(spark, f"{scratch}/in")
    wh = warehouse.Warehouse(f"{scratch}/wh")
    dims = airlines(spark), airports(spark)
    arrivals = raw_rows(spark, {"flight_num": "7"}, {"flight_num": "7"}, {"flight_num": None, "carrier": None})
    record = {"flight_date": "2025-03-01", "departure": {"iata": "JFK"}, "arrival": {"iata": "JFK"}}
    pages = spark.createDataFrame([_page(1, 1, [record] * 4)], schemas.FEED_PAGE)

    def refresh():
        return {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, inputs, wh, f"{scratch}/out").collect()}

    def flights():
        built = {t: spark.table(t).agg({c: "sum"}).first()[0] for t, c in (("fct_delays", "total_flights"), ("mart_route_performance", "total_flights"))}
        assert set(built.values()) == {spark.table("raw_flights").count()}
        return built["fct_delays"]

    assert refresh()["raw_flights"] == flights() == 6
    arrivals.coalesce(1).write.parquet(f"{scratch}/fact")
    for added in (9, 9):
        warehouse.fold_arrivals(spark, f"{scratch}/fact", *dims, wh)
        assert flights() == added
    assert refresh()["raw_flights"] == refresh()["stg_flights"] == flights() == 9
    nulls = {r.column_name: r.failures for r in spark.table("check_report").collect() if r.table_name == "stg_flights"}
    assert (nulls["flight_number"], nulls["carrier_code"]) == (1, 3)
    warehouse.load_pulls(spark, pages, *dims, wh)
    assert flights() == 13

    # A run that breaks off after writing its rows leaves nothing visible, and the next one adds them once.
    arrivals.limit(2).coalesce(1).write.mode("append").parquet(f"{scratch}/fact")
    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "_write_flights", lambda *a, write=warehouse._write_flights: (write(*a), 1 / 0))
        with pytest.raises(ZeroDivisionError):
            warehouse.fold_arrivals(spark, f"{scratch}/fact", *dims, wh)
    assert flights() == 13
    for _ in range(2):
        warehouse.fold_arrivals(spark, f"{scratch}/fact", *dims, wh)
        warehouse.load_pulls(spark, pages, *dims, wh)
        assert refresh()["raw_flights"] == flights() == 15
    # Another warehouse starts without these additions.
    other = warehouse.Warehouse(f"{scratch}/other")
    warehouse.store_flights(raw_rows(spark, {}), other)
    assert spark.table("raw_flights").count() == 1


def test_marts_after_an_addition_read_no_flights(spark, scratch):
    wh = warehouse.Warehouse(f"{scratch}/wh")
    warehouse.store_flights(raw_rows(spark, {}, {"carrier": "BB"}), wh)
    more = raw_rows(spark, {"arr_delay": 50}, {"origin": None}).withColumn("source", F.lit("file"))
    assert warehouse.add_flights(more.select(*reversed(more.columns)), wh) == 2
    assert warehouse.add_flights(more, wh) == 0
    partials = warehouse.flight_partials(spark, wh)
    assert all("/partials/" in f for f in partials.inputFiles())
    rebuilt = warehouse.rebuild_marts(spark, airlines(spark), airports(spark), wh)
    kept = {t: sorted(map(repr, rebuilt[t].collect())) for t in warehouse.MART_TABLES}
    whole = warehouse.build_marts(spark.table("raw_flights"), airlines(spark), airports(spark), wh)
    assert kept == {t: sorted(map(repr, whole[t].collect())) for t in warehouse.MART_TABLES}
