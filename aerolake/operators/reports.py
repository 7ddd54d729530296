"""Reports over the marts: API payloads, dashboard KPIs, map layers, BI views.

Inputs are mart-sized (one row per route, carrier-day or hour cell), so
these are small plans; the ones that start from staged flights
(``airline_delay_ranking``, ``cause_share_long`` and their hub variants)
aggregate per carrier first and join the airline names afterwards.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.joins import sized_broadcast
from aerolake.functions.numeric import mean_of, pct, round_half_away
from aerolake.operators.marts import with_airline

c = F.col

# Dashboard regions and their airport codes.
REGIONS = {
    "NA": ("ATL", "ORD", "DFW", "DEN", "LAX", "JFK", "SFO", "SEA", "LAS", "MCO"),
    "EU": ("LHR", "CDG", "FRA"),
    "APAC": ("DXB", "SIN", "HND", "SYD"),
}
ALL_REGIONS = "ALL"

# On-time bands for map colouring: below POOR_BELOW is poor, below
# WARNING_BELOW is warning, anything else good.
POOR_BELOW = 75.0
WARNING_BELOW = 85.0

# Flights per unit of route line weight, and the weight's bounds.
ROUTE_WEIGHT_DIVISOR = 18000.0
ROUTE_WEIGHT_MIN = 2.0
ROUTE_WEIGHT_MAX = 8.0

# Dashboard proxies: departure delay as a multiple of arrival delay, and
# cancellation rate as a multiple of the late share.
DEP_DELAY_PROXY_FACTOR = 0.92
CANCELLATION_PROXY_FACTOR = 0.12

UNKNOWN_AIRLINE = "Unknown Airline"

# JSON keys of the five cause shares, in cause order.
CAUSE_LABELS = ("Carrier", "Weather", "NAS (Air Traffic)", "Security", "Late Aircraft")


# ------------------------------------------------------------ network KPIs


def network_summary(fct: DataFrame, live_streamed_count: Column | int = 0) -> DataFrame:
    """One row of network KPIs from fct_delays; all zeros on empty input.

    Rates are over summed flights; the mean delays are unweighted means of
    the mart's daily means.
    """
    agg = fct.agg(
        F.coalesce(F.sum("total_flights"), F.lit(0)).cast("long").alias("total_flights"),
        F.coalesce(F.sum("diverted_flights"), F.lit(0)).cast("long").alias("total_diverted"),
        F.coalesce(F.sum("cancelled_flights"), F.lit(0)).cast("long").alias("_cancelled"),
        F.coalesce(F.sum("delayed_dep_flights_count"), F.lit(0)).cast("long").alias("_delayed"),
        F.avg("avg_dep_delay_mins").alias("_dep"),
        F.avg("avg_arr_delay_mins").alias("_arr"),
    )
    n = c("total_flights")

    def rate(x: Column) -> Column:
        return F.when(n > 0, round_half_away(x * F.lit(100.0) / n, 2)).otherwise(F.lit(0.0))

    live = live_streamed_count if isinstance(live_streamed_count, Column) else F.lit(live_streamed_count)
    return agg.select(
        "total_flights",
        "total_diverted",
        rate(c("_cancelled")).alias("cancellation_rate"),
        rate(c("_delayed")).alias("delay_rate"),
        F.coalesce(round_half_away(c("_dep"), 2), F.lit(0.0)).alias("avg_dep_delay"),
        F.coalesce(round_half_away(c("_arr"), 2), F.lit(0.0)).alias("avg_arr_delay"),
        live.cast("long").alias("live_streamed_count"),
    )


# ------------------------------------------------------------ carrier views


def delays_by_carrier(fct: DataFrame) -> DataFrame:
    """fct_delays rolled up by airline name, busiest first.

    ``avg_delay`` is the unweighted mean of the daily arrival means.
    """
    name = F.coalesce(c("airline_name"), F.lit(UNKNOWN_AIRLINE)).alias("airline_name")
    rolled = fct.groupBy(name).agg(
        F.sum("total_flights").cast("long").alias("flights"),
        F.avg("avg_arr_delay_mins").alias("_avg"),
        *[F.sum(f"total_{x}_delay_mins").cast("long").alias(x) for x in schemas.CAUSES],
    )
    return rolled.select(
        "airline_name",
        F.coalesce(c("flights"), F.lit(0)).cast("long").alias("flights"),
        F.coalesce(round_half_away(c("_avg"), 2), F.lit(0.0)).alias("avg_delay"),
        *[F.coalesce(c(x), F.lit(0)).cast("long").alias(x) for x in schemas.CAUSES],
    ).orderBy(c("flights").desc(), c("airline_name").asc_nulls_last())


def _cause_pcts(carriers: DataFrame) -> list[Column]:
    total = sum((c(x) for x in schemas.CAUSES[1:]), c(schemas.CAUSES[0]))
    return [
        F.when(total != 0, round_half_away(c(x) * F.lit(100.0) / total, 1)).otherwise(F.lit(0.0)).alias(f"{x}_pct")
        for x in schemas.CAUSES
    ]


def cause_breakdown(carriers: DataFrame) -> DataFrame:
    """Each airline's causes as percentages (1 dp) of its five-cause total."""
    return carriers.select("airline_name", *_cause_pcts(carriers))


def with_cause_shares(carriers: DataFrame) -> DataFrame:
    """delays_by_carrier rows with their cause percentages, same order."""
    return carriers.select("airline_name", "flights", "avg_delay", *_cause_pcts(carriers)).orderBy(
        c("flights").desc(), c("airline_name").asc_nulls_last()
    )


def carrier_delay_json(carriers: DataFrame, path: str | None = None) -> DataFrame:
    """One JSON object per airline, cause shares nested under ``delay_breakdown``.

    With ``path`` the records are also written there as JSON Lines.
    """
    shares = with_cause_shares(carriers)
    breakdown = F.struct(*[c(f"{x}_pct").alias(label) for x, label in zip(schemas.CAUSES, CAUSE_LABELS)])
    record = F.struct(
        c("airline_name").alias("carrier"),
        "flights",
        "avg_delay",
        breakdown.alias("delay_breakdown"),
    )
    out = (
        shares.select("airline_name", "flights", F.to_json(record, {"ignoreNullFields": "false"}).alias("record"))
        .orderBy(c("flights").desc(), c("airline_name").asc_nulls_last())
        .drop("flights")
    )
    if path is not None:
        out.select("record").write.mode("overwrite").text(path)
    return out


def top_carriers(carriers: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` busiest airlines with mean delay and cause shares."""
    return with_cause_shares(carriers).limit(k)


def _airline_partials(stg: DataFrame, airlines: DataFrame, measures: list[Column]) -> DataFrame:
    """Aggregate per carrier code first, then name the carriers.

    Per-code partials are tiny, so the lookup joins a handful of rows; codes
    sharing a name are re-added by the caller's roll-up.
    """
    per_code = stg.groupBy("carrier_code").agg(*measures)
    return with_airline(per_code, airlines)


def airline_delay_ranking(stg: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airlines by flight-weighted mean arrival delay, worst first."""
    named = _airline_partials(
        stg,
        airlines,
        [
            F.count(F.lit(1)).alias("flights"),
            F.sum(c("arr_delay_mins").cast("long")).alias("_sum"),
            F.count("arr_delay_mins").alias("_n"),
        ],
    )
    return (
        named.groupBy("airline_name")
        .agg(F.sum("flights").cast("long").alias("flights"), F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        .select("airline_name", "flights", mean_of(c("_sum"), c("_n")).alias("avg_arr_delay"))
        .orderBy(c("avg_arr_delay").desc_nulls_last(), c("airline_name").asc_nulls_last())
    )


def hub_drilldown(stg: DataFrame, airlines: DataFrame, hubs: Iterable[str] | DataFrame) -> DataFrame:
    """airline_delay_ranking over flights departing from ``hubs`` only.

    ``hubs`` is a set of codes (pushed to the scan as an IN filter) or a
    one-column DataFrame of codes (a semi join).
    """
    return airline_delay_ranking(from_hubs(stg, hubs), airlines)


def from_hubs(stg: DataFrame, hubs: Iterable[str] | DataFrame) -> DataFrame:
    """Staged flights whose origin is one of ``hubs`` (exact text)."""
    if isinstance(hubs, DataFrame):
        codes = hubs.select(hubs.columns[0]).withColumnRenamed(hubs.columns[0], "origin_airport").distinct()
        return stg.join(sized_broadcast(codes), "origin_airport", "left_semi")
    codes = sorted({h for h in hubs if h is not None})  # a null code matches no flight
    if not codes:
        return stg.where(F.lit(False))
    return stg.where(c("origin_airport").isin(codes))


def cause_share_long(stg: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per airline and cause: minutes and percent of the airline's cause total.

    No arrival-delay condition applies.  Percent is null when the airline's
    total is 0.
    """
    named = _airline_partials(
        stg, airlines, [F.sum(c(col).cast("long")).alias(col) for col in schemas.STAGED_CAUSE_COLUMNS]
    )
    per_airline = named.groupBy("airline_name").agg(
        *[F.coalesce(F.sum(col), F.lit(0)).cast("long").alias(col) for col in schemas.STAGED_CAUSE_COLUMNS]
    )
    total = sum((c(x) for x in schemas.STAGED_CAUSE_COLUMNS[1:]), c(schemas.STAGED_CAUSE_COLUMNS[0]))
    long = per_airline.withColumn("_total", total).unpivot(
        ["airline_name", "_total"], list(schemas.STAGED_CAUSE_COLUMNS), "cause", "delay_mins"
    )
    return long.select(
        "airline_name",
        "cause",
        c("delay_mins").cast("long").alias("delay_mins"),
        F.when(c("_total") != 0, c("delay_mins") * F.lit(100.0) / c("_total")).alias("pct_of_airline"),
    )


def hub_cause_share(stg: DataFrame, airlines: DataFrame, hubs: Iterable[str] | DataFrame) -> DataFrame:
    """cause_share_long over flights departing from ``hubs`` only."""
    return cause_share_long(from_hubs(stg, hubs), airlines)


# -------------------------------------------------------------- route views

ROUTE_REPORT_COLUMNS = (
    "route", "origin_airport", "origin_airport_name", "origin_city", "origin_latitude", "origin_longitude",
    "dest_airport", "dest_airport_name", "dest_city", "dest_latitude", "dest_longitude",
    "total_flights", "on_time_arrival_pct", "avg_arr_delay",
)

ROUTE_ARROW = " ➔ "  # heavy wide-headed rightwards arrow between the codes


def route_report(routes: DataFrame) -> DataFrame:
    """Route mart rows in API shape: a label and display defaults for nulls."""
    o, d = c("origin_airport"), c("dest_airport")
    return routes.select(
        F.concat(o, F.lit(ROUTE_ARROW), d).alias("route"),
        o,
        F.coalesce(c("origin_airport_name"), o).alias("origin_airport_name"),
        "origin_city",
        F.coalesce(c("origin_latitude"), F.lit(0.0)).alias("origin_latitude"),
        F.coalesce(c("origin_longitude"), F.lit(0.0)).alias("origin_longitude"),
        d,
        F.coalesce(c("dest_airport_name"), d).alias("dest_airport_name"),
        "dest_city",
        F.coalesce(c("dest_latitude"), F.lit(0.0)).alias("dest_latitude"),
        F.coalesce(c("dest_longitude"), F.lit(0.0)).alias("dest_longitude"),
        F.coalesce(c("total_flights"), F.lit(0)).cast("long").alias("total_flights"),
        F.coalesce(c("on_time_arrival_pct"), F.lit(100.0)).alias("on_time_arrival_pct"),
        F.coalesce(c("avg_arr_delay"), F.lit(0.0)).alias("avg_arr_delay"),
    )


def busiest_first(routes: DataFrame) -> DataFrame:
    """Routes ordered by traffic, then origin and destination (nulls last)."""
    return routes.orderBy(
        c("total_flights").desc_nulls_last(), c("origin_airport").asc_nulls_last(), c("dest_airport").asc_nulls_last()
    )


def top_routes(routes: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` busiest routes in route-report shape (a top-k, no full sort)."""
    return busiest_first(route_report(routes)).limit(k)


def region_codes(region: str) -> tuple[str, ...] | None:
    """Airport codes of a region; None for ``ALL``; empty for an unknown name."""
    if region == ALL_REGIONS:
        return None
    return REGIONS.get(region, ())


def filter_region(routes: DataFrame, region: str = ALL_REGIONS) -> DataFrame:
    """Routes with either end in the region; ``ALL`` keeps all, unknown keeps none."""
    codes = region_codes(region)
    if codes is None:
        return routes
    if not codes:
        return routes.where(F.lit(False))
    return routes.where(c("origin_airport").isin(list(codes)) | c("dest_airport").isin(list(codes)))


def search_routes(routes: DataFrame, text: str, region: str = ALL_REGIONS) -> DataFrame:
    """Routes of a region whose codes or upper-cased cities contain the text.

    The match is a literal, case-insensitive substring test: ``%`` and
    ``_`` match themselves; a null city never matches; empty text keeps all.
    """
    kept = filter_region(routes, region)
    if text == "":
        return kept
    q = F.upper(F.lit(text))
    hit = (
        c("origin_airport").contains(q)
        | c("dest_airport").contains(q)
        | F.upper(c("origin_city")).contains(q)
        | F.upper(c("dest_city")).contains(q)
    )
    return kept.where(F.coalesce(hit, F.lit(False)))


def on_time_band_of(pct_col: Column) -> Column:
    """``poor`` below 75, ``warning`` below 85, else ``good``."""
    return (
        F.when(pct_col < POOR_BELOW, F.lit("poor"))
        .when(pct_col < WARNING_BELOW, F.lit("warning"))
        .otherwise(F.lit("good"))
    )


def on_time_band(report: DataFrame) -> DataFrame:
    """Each route's on-time band for map colouring."""
    return report.select(
        "origin_airport", "dest_airport", "on_time_arrival_pct", on_time_band_of(c("on_time_arrival_pct")).alias("on_time_band")
    )


def route_weight_of(total: Column, divisor: float = ROUTE_WEIGHT_DIVISOR) -> Column:
    """Traffic line weight: flights / divisor clamped to [2, 8]."""
    return F.least(F.lit(ROUTE_WEIGHT_MAX), F.greatest(F.lit(ROUTE_WEIGHT_MIN), total.cast("double") / F.lit(float(divisor))))


def route_weight(report: DataFrame, divisor: float = ROUTE_WEIGHT_DIVISOR) -> DataFrame:
    """Each route's line weight on the route map."""
    return report.select("origin_airport", "dest_airport", "total_flights", route_weight_of(c("total_flights"), divisor).alias("route_weight"))


COORDINATES = ("origin_latitude", "origin_longitude", "dest_latitude", "dest_longitude")


def _has_coordinates() -> Column:
    cond = F.lit(True)
    for x in COORDINATES:
        cond = cond & c(x).isNotNull()
    return cond


def mappable_routes(routes: DataFrame) -> DataFrame:
    """Mart routes with all four coordinates (0.0 is a real value) and their band."""
    return routes.where(_has_coordinates()).select(
        "origin_airport", "dest_airport", *COORDINATES, "total_flights", "on_time_arrival_pct",
        on_time_band_of(F.coalesce(c("on_time_arrival_pct"), F.lit(100.0))).alias("on_time_band"),
    )


def airport_nodes(routes: DataFrame) -> DataFrame:
    """Distinct route ends that have coordinates, for map pins."""
    def end(e: str) -> Column:
        return F.struct(
            c(f"{e}_airport").alias("iata_code"),
            F.coalesce(c(f"{e}_airport_name"), c(f"{e}_airport")).alias("airport_name"),
            c(f"{e}_city").alias("city"),
            c(f"{e}_latitude").alias("latitude"),
            c(f"{e}_longitude").alias("longitude"),
        )

    nodes = routes.select(F.inline(F.array(end("origin"), end("dest"))))
    return nodes.where(c("latitude").isNotNull() & c("longitude").isNotNull()).distinct()


def regional_kpis(report: DataFrame, region: str = ALL_REGIONS) -> DataFrame:
    """Flight-weighted KPIs over the region's routes (route-report shape), one row.

    The weighted on-time rate is exact: the 2-dp rates are added as integer
    hundredths.  With no routes every value is 0 except on-time, 100.
    """
    kept = filter_region(report, region)
    n = c("total_flights")
    agg = kept.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_flights"),
        F.sum(c("avg_arr_delay") * n).alias("_delay_x_n"),
        F.sum(F.round(c("on_time_arrival_pct") * F.lit(100.0), 0).cast("long") * n).alias("_hundredths_x_n"),
    )
    total = c("total_flights")
    delay = F.when(total > 0, c("_delay_x_n") / total).otherwise(F.lit(0.0))
    on_time = F.when(total > 0, c("_hundredths_x_n") / (total * F.lit(100.0))).otherwise(F.lit(100.0))
    return agg.select(
        "total_flights",
        round_half_away(delay, 1).alias("avg_arr_delay"),
        on_time.alias("avg_on_time_pct"),
        round_half_away(delay * F.lit(DEP_DELAY_PROXY_FACTOR), 1).alias("avg_dep_delay_proxy"),
        F.when(total > 0, round_half_away((F.lit(100.0) - on_time) * F.lit(CANCELLATION_PROXY_FACTOR), 2))
        .otherwise(F.lit(0.0))
        .alias("cancellation_rate_proxy"),
    )


def route_dashboard(routes: DataFrame, region: str = ALL_REGIONS, k: int = 25) -> DataFrame:
    """Headline KPIs over the busiest ``k`` routes that touch the region."""
    return regional_kpis(filter_region(top_routes(routes, k), region))


def dashboard_by_region(routes: DataFrame, k: int = 25) -> DataFrame:
    """Headline KPIs of every region over the network's busiest ``k`` routes.

    The routes are chosen before any region is applied; a region that none of
    them touches keeps its row.
    """
    rows = [route_dashboard(routes, r, k).select(F.lit(r).alias("region"), "*") for r in (ALL_REGIONS, *REGIONS)]
    return reduce(DataFrame.unionByName, rows)


def route_map_layers(routes: DataFrame, region: str = ALL_REGIONS, k: int = 25, divisor: float = ROUTE_WEIGHT_DIVISOR) -> DataFrame:
    """Drawable top routes of a region with colour band and line weight.

    The top ``k`` is taken from the mart itself (same order as top_routes),
    so the mart's nullable coordinates decide what can be drawn.
    """
    top = filter_region(busiest_first(routes).limit(k), region)
    return top.where(_has_coordinates()).select(
        "origin_airport",
        "dest_airport",
        "total_flights",
        on_time_band_of(F.coalesce(c("on_time_arrival_pct"), F.lit(100.0))).alias("on_time_band"),
        route_weight_of(c("total_flights"), divisor).alias("route_weight"),
    )


# ------------------------------------------------------------ hourly views


def congestion_grid(cong: DataFrame) -> DataFrame:
    """Congestion cells with zero defaults, ordered by weekday then hour."""
    return cong.select(
        "dep_hour",
        "day_of_week",
        "day_of_week_num",
        "total_scheduled_flights",
        F.coalesce(c("dep_delay_rate_pct"), F.lit(0.0)).alias("dep_delay_rate_pct"),
        F.coalesce(c("avg_dep_delay_mins"), F.lit(0.0)).alias("avg_dep_delay_mins"),
    ).orderBy(c("day_of_week_num").asc_nulls_last(), c("dep_hour").asc_nulls_last())


def hourly_profile(spark: SparkSession, cong: DataFrame) -> DataFrame:
    """24 hourly rows: operated traffic and the mean of weekday delay rates (1 dp).

    The 2-dp rates are averaged as integer hundredths, so the mean is exact
    before its single rounding.  Hours without cells give 0 and 0.
    """
    per_hour = (
        cong.where(c("dep_hour").between(0, 23))
        .groupBy("dep_hour")
        .agg(
            F.sum("total_scheduled_flights").cast("long").alias("_flights"),
            F.sum(F.round(c("dep_delay_rate_pct") * F.lit(100.0), 0).cast("long")).alias("_hundredths"),
            F.count("dep_delay_rate_pct").alias("_cells"),
        )
    )
    hours = spark.range(24).select(c("id").cast("int").alias("dep_hour"))
    joined = hours.join(F.broadcast(per_hour), "dep_hour", "left")
    mean = F.when(c("_cells") > 0, round_half_away(c("_hundredths") / (c("_cells") * F.lit(100.0)), 1))
    return joined.select(
        "dep_hour",
        F.concat(F.lpad(c("dep_hour").cast("string"), 2, "0"), F.lit(":00")).alias("hour_label"),
        F.coalesce(c("_flights"), F.lit(0)).cast("long").alias("total_flights"),
        F.coalesce(mean, F.lit(0.0)).alias("avg_delay_rate_pct"),
    ).orderBy("dep_hour")


# ------------------------------------------------------------ live congestion


def hub_congestion(cells: DataFrame, usual: DataFrame) -> DataFrame:
    """Late departures per date, hour and airport beside the rate that is usual for the hour and weekday.

    ``cells`` come from :func:`aerolake.operators.marts.hub_cells`; ``usual``
    is the congestion mart.  Hours and weekdays compare null-safe.
    """
    level = usual.select(
        c("dep_hour").alias("_hour"), c("day_of_week_num").alias("_day"), c("dep_delay_rate_pct").alias("usual_delay_rate_pct")
    )
    same = cells["dep_hour"].eqNullSafe(c("_hour")) & cells["day_of_week_num"].eqNullSafe(c("_day"))
    return cells.join(sized_broadcast(level, checked=usual), same, "left").select(
        "flight_date",
        "dep_hour",
        "origin_airport",
        "flights",
        "delayed_flights",
        round_half_away(pct(c("delayed_flights"), c("flights")), 2).alias("dep_delay_rate_pct"),
        "usual_delay_rate_pct",
    )
