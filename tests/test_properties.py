"""Properties checked on many generated values at once."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolake.functions.clock import pad_hhmm
from aerolake.functions.numeric import pct, round_half_away
from aerolake.operators import cleaning

pairs = st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=400)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_rates_round_like_duckdb(spark, rows):
    rows = [(min(a, b), b) for a, b in rows] + [(23, 4000), (1188, 6214), (1, 8), (3, 8)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [
        (r[0], r[1])
        for r in df.select(round_half_away(pct(F.col("a"), F.col("b")), 2), round_half_away(pct(F.col("a"), F.col("b")), 1)).collect()
    ]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, a BIGINT, b BIGINT)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", [(i, a, b) for i, (a, b) in enumerate(rows)])
    want = con.execute(
        "SELECT round(CAST(a AS DOUBLE) * 100 / b, 2) + 0.0, round(CAST(a AS DOUBLE) * 100 / b, 1) + 0.0 FROM t ORDER BY i"
    ).fetchall()
    assert got == [tuple(w) for w in want]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(-1000, 1000, allow_nan=False).map(lambda x: round(x, 3)), min_size=1, max_size=300))
def test_signed_rounding_is_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(2.5,), (-2.5,), (0.05,), (-0.05,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 1)).collect()]
    con = duckdb.connect()
    want = [con.execute("SELECT round(CAST(? AS DOUBLE), 1) + 0.0", [v]).fetchone()[0] for v in [r[0] for r in df.collect()]]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-500, 100_000)), min_size=1, max_size=300))
def test_attribution_parts_add_up_and_backfill_is_idempotent(spark, delays):
    df = spark.createDataFrame([(d, 0, 0, 0, 0, 0) for d in delays], "arr_delay int, carrier_delay int, weather_delay int, nas_delay int, security_delay int, late_aircraft_delay int")
    parts = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
    attributed = cleaning.attribute_delay(df).collect()
    for r in attributed:
        total = sum(r[p] for p in parts)
        assert total == (r.arr_delay if r.arr_delay is not None and r.arr_delay > 15 else 0)
        assert min(r[p] for p in parts) >= 0
    once = cleaning.backfill_delay_causes(df)
    assert once.collect() == cleaning.backfill_delay_causes(once).collect()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789", max_size=4)), min_size=1, max_size=200))
def test_padding_is_idempotent_and_four_wide(spark, clocks):
    df = spark.createDataFrame([(c,) for c in clocks], "t string")
    rows = df.select("t", pad_hhmm(F.col("t")).alias("p"), pad_hhmm(pad_hhmm(F.col("t"))).alias("pp")).collect()
    for r in rows:
        assert r.p == r.pp
        assert (r.t is None and r.p is None) or (len(r.p) == 4 and r.p.endswith(r.t))
