"""Writers, loosely typed inputs and JSON shapes."""

from __future__ import annotations

import json
import os
import threading

import pytest

from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators import cleaning, marts, reports
from aerolake.plans import warehouse
from aerolake.sources import sinks

from .builders import airlines, raw_rows


def test_loosely_typed_rows_are_typed(spark):
    loose = spark.createDataFrame(
        [("2025-03-01", "AA", 100, "ATL", "x", "ORD", "y", 830, "5", "1030", 7, "1", 0, None, 0, 0, 0, 0)],
        ",".join(
            f"{f.name} {t}"
            for f, t in zip(
                schemas.FLIGHT_CSV.fields,
                ["string", "string", "int", "string", "string", "string", "string", "int", "string", "string", "int",
                 "string", "int", "int", "int", "int", "int", "int"],
            )
        ),
    )
    typed = cleaning.cast_raw_types(loose)
    assert typed.schema == schemas.FLIGHT_CSV
    r = typed.first()
    assert (str(r.flight_date), r.flight_num, r.dep_time, r.dep_delay, r.cancelled) == ("2025-03-01", "100", "830", 5, 1)


def test_append_keeps_duplicates(spark, scratch):
    wh = warehouse.Warehouse(scratch)
    first = raw_rows(spark, {"flight_num": "1"})
    warehouse.store_flights(first, wh)
    more = raw_rows(spark, {"flight_num": "1"}, {"flight_num": "2"}).withColumn("source", F.lit("more"))
    assert warehouse.add_flights(more.select(*reversed(more.columns)), wh) == 2
    assert sorted(r.flight_num for r in spark.table("raw_flights").collect()) == ["1", "1", "2"]


def test_readers_always_find_a_replaced_table(spark, scratch):
    sinks.materialize_table(spark.range(5), "replaced", f"{scratch}/t")
    seen, failed, done = set(), [], threading.Event()

    def read():
        while not done.is_set():
            try:
                seen.add(spark.table("replaced").count())
            except Exception as exc:
                failed.append(exc)

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(6, 16):
        sinks.materialize_table(spark.range(n), "replaced", f"{scratch}/t")
    done.set()
    reader.join()
    assert not failed and seen <= set(range(5, 16))
    assert len(os.listdir(f"{scratch}/t")) == sinks.KEPT_VERSIONS


def test_failed_rebuild_keeps_the_old_table(spark, scratch):
    sinks.materialize_table(spark.range(3), "rebuilt", scratch)
    broken = spark.range(5).select(F.raise_error(F.lit("no")).cast("long").alias("id"))
    with pytest.raises(Exception, match="no"):
        sinks.materialize_table(broken, "rebuilt", scratch)
    before = spark.table("rebuilt")
    assert before.count() == 3
    sinks.materialize_table(spark.range(4), "rebuilt", scratch)
    assert (before.count(), spark.table("rebuilt").count()) == (3, 4)


def test_partition_is_written_in_few_files(spark, scratch):
    rows = spark.range(4000, numPartitions=16).select("id", (F.col("id") % 5).alias("part"))
    sinks.write_parquet(rows, f"{scratch}/p", partition_by=["part"])
    assert len(spark.read.parquet(f"{scratch}/p").inputFiles()) <= 10


def test_partitioned_parquet_write(spark, scratch):
    import datetime as dt

    rows = raw_rows(spark, {"flight_date": dt.date(2025, 3, 1)}, {"flight_date": dt.date(2025, 3, 2)}, {"flight_date": None})
    path = os.path.join(scratch, "raw")
    assert sinks.write_parquet(rows, path, partition_by=["flight_date"]) == 3
    assert sorted(p for p in os.listdir(path) if p.startswith("flight_date=")) == [
        "flight_date=2025-03-01", "flight_date=2025-03-02", "flight_date=__HIVE_DEFAULT_PARTITION__",
    ]
    back = spark.read.parquet(path).where(F.col("flight_date") == "2025-03-02")
    assert back.count() == 1


def test_hubs_as_a_table(spark):
    stg = cleaning.stage_flights(raw_rows(spark, {"origin": "ATL"}, {"origin": "LHR"}, {"origin": "ORD"}))
    hubs = spark.createDataFrame([("ATL",), ("ATL",), ("LHR",)], "code string")
    got = reports.hub_drilldown(stg, airlines(spark), hubs).first()
    assert (got.airline_name, got.flights) == ("Alpha Air", 2)


def test_json_records_keep_nulls_and_text(spark, scratch):
    df = spark.createDataFrame([("Zürich ➔ Köln", None, 3, 1.5)], "route string, city string, n long, x double")
    rec = json.loads(sinks.to_json_records(df, os.path.join(scratch, "json")).first().record)
    assert rec == {"route": "Zürich ➔ Köln", "city": None, "n": 3, "x": 1.5}
    written = [json.loads(line) for f in os.listdir(f"{scratch}/json") if f.endswith(".json")
               for line in open(os.path.join(scratch, "json", f))]
    assert written == [rec]


def test_carrier_json_nests_the_cause_shares(spark, scratch):
    stg = cleaning.stage_flights(raw_rows(spark, {"arr_delay": 40, "carrier_delay": 10, "weather_delay": 30}))
    carriers = reports.delays_by_carrier(marts.fct_delays(stg, airlines(spark)))
    rec = json.loads(reports.carrier_delay_json(carriers).first().record)
    out = os.path.join(scratch, "carriers")
    reports.carrier_delay_json(carriers, out)
    lines = [json.loads(line) for f in os.listdir(out) if f.startswith("part-") for line in open(os.path.join(out, f))]
    assert lines == [rec]
    assert rec == {
        "carrier": "Alpha Air",
        "flights": 1,
        "avg_delay": 40.0,
        "delay_breakdown": {"Carrier": 25.0, "Weather": 75.0, "NAS (Air Traffic)": 0.0, "Security": 0.0, "Late Aircraft": 0.0},
    }


def test_top_carriers_fill_missing_shares_with_zero(spark):
    stg = cleaning.stage_flights(raw_rows(spark, *[{"carrier": c} for c in ("AA", "AA", "BB", "CC", None)]))
    top = reports.top_carriers(reports.delays_by_carrier(marts.fct_delays(stg, airlines(spark))), 2).collect()
    assert [(r.airline_name, r.flights, r.carrier_pct) for r in top] == [("Alpha Air", 2, 0.0), ("BB", 1, 0.0)]
