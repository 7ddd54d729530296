"""The three marts over staged flights, and their lookups.

Each mart is written as *additive partials* (counts and exact sums per
group) followed by a *finish* step (means, rounded rates, lookups).  Batch
runs both in one plan: Spark aggregates partially on the map side, so one
shuffle of one row per group and task is all a mart costs, however hot a
hub airport is.  The streaming marts keep the same partials as state and
finish them after every micro-batch, so batch and stream share one
definition.

Lookups are joined *after* aggregation, so they touch one row per group,
not one per flight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.causes import LATE_AFTER_MINUTES
from aerolake.functions.joins import sized_broadcast
from aerolake.functions.numeric import count_where, mean_of, pct, round_half_away

c = F.col

# English weekday names indexed by Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _sum_long(col: Column) -> Column:
    return F.sum(col.cast("long"))


# ------------------------------------------------------------- time buckets


def dep_hour(scheduled_dep_time: Column) -> Column:
    """Hour from the first two HHMM characters; 0 when the time is null."""
    return F.substring(F.coalesce(scheduled_dep_time, F.lit("0000")), 1, 2).try_cast("int")


def time_buckets(stg: DataFrame) -> DataFrame:
    """Add ``dep_hour``, English ``day_of_week`` and Sunday-based ``day_of_week_num``.

    The weekday comes from the date alone, so neither time zone nor locale
    changes it.
    """
    dow = F.dayofweek(c("flight_date"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return stg.withColumns(
        {
            "dep_hour": dep_hour(c("scheduled_dep_time")),
            "day_of_week": F.when(dow.isNotNull(), F.element_at(names, dow)),
            "day_of_week_num": (dow - 1).cast("int"),
        }
    )


def operated_flights(stg: DataFrame) -> DataFrame:
    """Drop cancelled flights; diverted ones stay."""
    return stg.where(~c("is_cancelled"))


# ------------------------------------------------------------------ lookups


def with_airline(df: DataFrame, airlines: DataFrame, fallback_to_code: bool = True) -> DataFrame:
    """Left lookup of ``airline_name`` by ``carrier_code``.

    With ``fallback_to_code`` an unmatched code (or a null name) shows the
    code itself; a null code stays null.  Airline codes must be unique.
    """
    names = airlines.select(c("carrier_code").alias("_code"), c("airline_name").alias("_name"))
    joined = df.join(sized_broadcast(names, checked=airlines), df["carrier_code"] == c("_code"), "left")
    name = F.coalesce(c("_name"), c("carrier_code")) if fallback_to_code else c("_name")
    return joined.withColumn("airline_name", name).drop("_code", "_name")


AIRPORT_ATTRIBUTES = ("airport_name", "city", "state", "latitude", "longitude")


def _airport_side(airports: DataFrame, end: str, attrs=AIRPORT_ATTRIBUTES) -> DataFrame:
    cols = [c("iata_code").alias(f"_{end}_code")]
    for a in attrs:
        out = f"{end}_{a}" if a != "airport_name" else f"{end}_airport_name"
        cols.append(c(a).alias(out))
    return airports.select(*cols)


def with_airports(df: DataFrame, airports: DataFrame, ends=("origin", "dest")) -> DataFrame:
    """Left lookups of name, city, state and coordinates for each route end.

    Adds ``<end>_airport_name``, ``<end>_city``, ``<end>_state``,
    ``<end>_latitude`` and ``<end>_longitude``; null when the code is not
    an airport.  Airport codes must be unique.
    """
    out = df
    for end in ends:
        side = sized_broadcast(_airport_side(airports, end), checked=airports)
        out = out.join(side, out[f"{end}_airport"] == c(f"_{end}_code"), "left").drop(f"_{end}_code")
    return out


def flight_star(stg: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flight-grain BI extract: staged rows, origin airport attributes, airline name."""
    origin = airports.select(
        c("iata_code").alias("_origin_code"),
        "airport_name",
        c("city").alias("airport_city"),
        c("state").alias("airport_state"),
        c("country").alias("airport_country"),
        "latitude",
        "longitude",
    )
    joined = stg.join(sized_broadcast(origin, checked=airports), stg["origin_airport"] == c("_origin_code"), "left")
    joined = joined.drop("_origin_code")
    return with_airline(joined, airlines, fallback_to_code=False)


# ----------------------------------------------------------- mart partials

FCT_KEYS = ("flight_date", "carrier_code")
ROUTE_KEYS = ("origin_airport", "dest_airport")
CONGESTION_KEYS = ("dep_hour", "day_of_week", "day_of_week_num")

MART_KEYS = {
    "fct_delays": FCT_KEYS,
    "mart_route_performance": ROUTE_KEYS,
    "mart_congestion": CONGESTION_KEYS,
}


def partial_measures(late_after: int = LATE_AFTER_MINUTES) -> dict[str, Column]:
    """Every additive partial any mart needs, by name (counts and exact sums).

    Congestion counts only operated flights, so its measures are
    conditional (``total_scheduled_flights``, ``delayed_flights``,
    ``op_dep_*``); a cell whose flights were all cancelled has a zero
    count and is dropped when the mart is finished.
    """
    late = c("arr_delay_mins") > late_after
    dep_late = c("dep_delay_mins") > late_after
    operated = ~c("is_cancelled")
    on_time = operated & ~c("is_diverted") & (c("arr_delay_mins") <= late_after)
    m = {
        "total_flights": F.count(F.lit(1)),
        "cancelled_flights": count_where(c("is_cancelled")),
        "diverted_flights": count_where(c("is_diverted")),
        "delayed_dep_flights_count": count_where(dep_late),
        "delayed_arr_flights_count": count_where(late),
        "dep_sum": _sum_long(c("dep_delay_mins")),
        "dep_n": F.count(c("dep_delay_mins")),
        "arr_sum": _sum_long(c("arr_delay_mins")),
        "arr_n": F.count(c("arr_delay_mins")),
    }
    for cause in schemas.CAUSES:
        late_value = F.when(late, c(f"{cause}_delay_mins"))
        m[f"{cause}_sum"] = _sum_long(late_value)
        m[f"{cause}_n"] = F.count(late_value)
    m["on_time_n"] = count_where(on_time)
    m["operated_n"] = count_where(operated)
    m["total_scheduled_flights"] = count_where(operated)
    m["delayed_flights"] = count_where(operated & dep_late)
    m["op_dep_sum"] = _sum_long(F.when(operated, c("dep_delay_mins")))
    m["op_dep_n"] = F.count(F.when(operated, c("dep_delay_mins")))
    return m


MART_MEASURES = {
    "fct_delays": (
        "total_flights", "cancelled_flights", "diverted_flights", "delayed_dep_flights_count",
        "delayed_arr_flights_count", "dep_sum", "dep_n", "arr_sum", "arr_n",
        *[f"{x}_{p}" for x in schemas.CAUSES for p in ("sum", "n")],
    ),
    "mart_route_performance": (
        "total_flights", "cancelled_flights", "diverted_flights", "dep_sum", "dep_n", "arr_sum", "arr_n",
        "on_time_n", "operated_n",
    ),
    "mart_congestion": ("total_scheduled_flights", "delayed_flights", "op_dep_sum", "op_dep_n"),
}


def partials(stg: DataFrame, mart: str, late_after: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Additive partials of one mart per group of its keys."""
    m = partial_measures(late_after)
    source = time_buckets(stg) if mart == "mart_congestion" else stg
    return source.groupBy(*MART_KEYS[mart]).agg(*[m[n].alias(n) for n in MART_MEASURES[mart]])


def all_mart_keys() -> list[str]:
    """Every mart key, each once, in mart order."""
    return list(dict.fromkeys(k for keys in MART_KEYS.values() for k in keys))


def _grouping_id(mart: str) -> int:
    keys = all_mart_keys()
    return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in MART_KEYS[mart])


def all_mart_partials(stg: DataFrame, late_after: int = LATE_AFTER_MINUTES, by: tuple[str, ...] = ()) -> DataFrame:
    """Partials of all three marts from one pass over the staged rows.

    One scan, one shuffle: each row is expanded into its three grouping
    sets and aggregated map-side before the exchange.  ``grouping_set``
    tells the marts' groups apart (a real null key stays distinct from an
    ungrouped one).  Select one mart with :func:`mart_partials_of`.  The
    columns ``by`` split every mart's groups further.
    """
    m = partial_measures(late_after)
    names = list(dict.fromkeys(n for ns in MART_MEASURES.values() for n in ns))
    keys = all_mart_keys()
    sets = [[*by, *ks] for ks in MART_KEYS.values()]
    return (
        time_buckets(stg)
        .groupingSets(sets, *by, *keys)
        .agg(F.grouping_id().alias("grouping_set"), *[m[n].alias(n) for n in names])
    )


def mart_partials_of(all_partials: DataFrame, mart: str) -> DataFrame:
    """One mart's partials out of :func:`all_mart_partials`."""
    return all_partials.where(c("grouping_set") == _grouping_id(mart)).select(
        *MART_KEYS[mart], *MART_MEASURES[mart]
    )


def merge_partials(partials: DataFrame, keys) -> DataFrame:
    """Add up partials that share keys (history plus stream, or several days)."""
    measures = [x for x in partials.columns if x not in keys]
    return partials.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def fct_delays_partials(stg: DataFrame, late_after: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Additive partials of fct_delays per flight date and carrier."""
    return partials(stg, "fct_delays", late_after)


def fct_measures(partials: DataFrame) -> DataFrame:
    """fct_delays from its partials, without the airline name; no lookup is read."""
    cols = [c(k) for k in FCT_KEYS] + [
        c("total_flights").cast("long"),
        c("cancelled_flights").cast("long"),
        c("diverted_flights").cast("long"),
        c("delayed_dep_flights_count").cast("long"),
        c("delayed_arr_flights_count").cast("long"),
        mean_of(c("dep_sum"), c("dep_n")).alias("avg_dep_delay_mins"),
        mean_of(c("arr_sum"), c("arr_n")).alias("avg_arr_delay_mins"),
    ]
    cols += [F.coalesce(c(f"{x}_sum"), F.lit(0)).cast("long").alias(f"total_{x}_delay_mins") for x in schemas.CAUSES]
    cols += [mean_of(c(f"{x}_sum"), c(f"{x}_n")).alias(f"avg_{x}_delay_mins") for x in schemas.CAUSES]
    return partials.select(*cols)


def fct_delays_finish(partials: DataFrame, airlines: DataFrame) -> DataFrame:
    """fct_delays columns from its partials, then the airline name."""
    return with_airline(fct_measures(partials), airlines)


def fct_delays(stg: DataFrame, airlines: DataFrame) -> DataFrame:
    """Daily carrier punctuality: counts, mean delays and late-arrival cause minutes."""
    return fct_delays_finish(fct_delays_partials(stg), airlines)


# ---------------------------------------------------------- route performance


def route_partials(stg: DataFrame, late_after: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Additive partials of the route mart per directed origin and destination."""
    return partials(stg, "mart_route_performance", late_after)


ROUTE_COLUMNS = (
    "origin_airport", "origin_airport_name", "origin_city", "origin_state", "origin_latitude", "origin_longitude",
    "dest_airport", "dest_airport_name", "dest_city", "dest_state", "dest_latitude", "dest_longitude",
    "total_flights", "cancelled_flights", "diverted_flights", "avg_dep_delay", "avg_arr_delay",
    "on_time_arrival_pct", "cancellation_rate_pct",
)


def route_finish(partials: DataFrame, airports: DataFrame) -> DataFrame:
    """Route mart columns from its partials, then both airports' attributes."""
    measures = partials.select(
        *[c(k) for k in ROUTE_KEYS],
        c("total_flights").cast("long"),
        c("cancelled_flights").cast("long"),
        c("diverted_flights").cast("long"),
        mean_of(c("dep_sum"), c("dep_n")).alias("avg_dep_delay"),
        mean_of(c("arr_sum"), c("arr_n")).alias("avg_arr_delay"),
        round_half_away(pct(c("on_time_n"), c("operated_n")), 2).alias("on_time_arrival_pct"),
        round_half_away(pct(c("cancelled_flights"), c("total_flights")), 2).alias("cancellation_rate_pct"),
    )
    return with_airports(measures, airports).select(*ROUTE_COLUMNS)


def route_performance(stg: DataFrame, airports: DataFrame) -> DataFrame:
    """Directed route mart: traffic, cancellations, diversions, delays, on-time and cancellation rates."""
    return route_finish(route_partials(stg), airports)


# --------------------------------------------------------------- congestion


def congestion_partials(stg: DataFrame, late_after: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Additive partials of the congestion mart; only operated flights count."""
    return partials(stg, "mart_congestion", late_after)


def congestion_finish(partials: DataFrame) -> DataFrame:
    """Congestion mart columns from its partials; cells without operated flights are absent."""
    return partials.where(c("total_scheduled_flights") > 0).select(
        *[c(k) for k in CONGESTION_KEYS],
        c("total_scheduled_flights").cast("long"),
        c("delayed_flights").cast("long"),
        mean_of(c("op_dep_sum"), c("op_dep_n")).alias("avg_dep_delay_mins"),
        round_half_away(pct(c("delayed_flights"), c("total_scheduled_flights")), 2).alias("dep_delay_rate_pct"),
    )


def congestion(stg: DataFrame) -> DataFrame:
    """Hour-by-weekday congestion of operated flights; empty cells are absent."""
    return congestion_finish(congestion_partials(stg))


def hub_cells(stg: DataFrame, late_after: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Operated and late-departing flights per date, departure hour and origin airport."""
    return (
        operated_flights(time_buckets(stg))
        .groupBy("flight_date", "dep_hour", "day_of_week_num", "origin_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            count_where(c("dep_delay_mins") > late_after).alias("delayed_flights"),
        )
    )


def finish(mart: str, partials: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Finish one mart from its partials (means, rates, lookups)."""
    if mart == "fct_delays":
        return fct_delays_finish(partials, airlines)
    if mart == "mart_route_performance":
        return route_finish(partials, airports)
    if mart == "mart_congestion":
        return congestion_finish(partials)
    raise ValueError(f"unknown mart {mart!r}")
