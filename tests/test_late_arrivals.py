"""Late-arrival model: quality on later flights, equal inputs, odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.operators.cleaning import stage_flights
from aerolake.operators.late_arrivals import predict_late_arrivals, train_late_arrivals
from aerolake.plans import jobs

from .builders import raw_rows
from .conftest import sf_dir


def test_live_flights_are_scored_better_than_by_the_usual_share(spark):
    tables = sf_dir("sf0.001")
    scored = jobs.predict_late_arrivals(spark, tables).persist()
    live = spark.read.parquet(f"{tables}/flight_stream.parquet")
    assert scored.count() == live.where(~F.coalesce(F.col("cancelled") == 1, F.lit(False))).count()
    assert scored.where("late_probability is null or not late_probability between 0 and 1").isEmpty()

    usual = jobs.staged(spark, tables).where("not is_cancelled and not is_diverted").agg(F.avg((F.col("arr_delay_mins") > 15).cast("int"))).first()[0]
    late = (F.col("arr_delay_mins") > 15).cast("int")
    errors = scored.where("not is_diverted and arr_delay_mins is not null").agg(
        F.avg((F.col("late_probability") - late) ** 2), F.avg((F.lit(usual) - late) ** 2)
    )
    model, constant = errors.first()
    assert model <= constant / 2


def test_only_what_is_known_at_departure_counts(spark, tmp_path):
    history = [{"dep_delay": d, "arr_delay": d, "origin": o} for d in range(-5, 60, 5) for o in ("ATL", "JFK")]
    history += [{"dep_delay": 0, "arr_delay": 90, "cancelled": 1}, {"dep_delay": 0, "arr_delay": None}]
    path = str(tmp_path / "model")
    train_late_arrivals(stage_flights(raw_rows(spark, *history)), path)
    flights = [
        {"dep_delay": 50, "arr_delay": 0},
        {"dep_delay": 50, "arr_delay": 70, "diverted": 1},
        {"dep_delay": -5, "arr_delay": 70},
        {"dep_delay": None, "carrier": None, "origin": "???", "dest": None, "dep_time": None, "flight_date": None},
        {"dep_delay": 2_000_000_000, "flight_date": dt.date(1999, 1, 1)},
        {"dep_delay": 50, "cancelled": 1},
    ]
    rows = predict_late_arrivals(stage_flights(raw_rows(spark, *flights)), path).collect()
    assert len(rows) == 5
    by_delay = {}
    for r in rows:
        assert 0 <= r.late_probability <= 1
        by_delay.setdefault(r.dep_delay_mins, set()).add(r.late_probability)
    assert len(by_delay[50]) == 1
    assert min(by_delay[50]) > 0.5 > max(by_delay[-5])


def test_nothing_to_learn_from(spark, tmp_path):
    with pytest.raises(ValueError, match="no flown flight"):
        train_late_arrivals(stage_flights(raw_rows(spark, {"cancelled": 1})), str(tmp_path / "model"))
