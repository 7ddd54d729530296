"""One job per report, over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``flight_records``, ``feed_records``, ``feed_pages``, ``flight_stream``,
``airlines`` and ``airports`` as ``<name>.parquet``, and returns the
report as a lazy DataFrame.  Jobs that store tables write each result to a
new folder under the application's folder in the cluster's shared
checkpoint folder.

Reports read a mart (``fct_delays``, ``mart_route_performance``,
``mart_congestion``) that is stored in the folder under its name, and build it
from flight rows only where there is none.  Store it again after a change of
the flights.

History rows are the cleaned flight records (causes filled, clocks padded,
timestamps built); staged rows are those renamed and typed.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.clock import iso_clock, iso_wall_clock, pad_hhmm
from aerolake.operators import cleaning, late_arrivals, marts, quality, reports
from aerolake.plans import dashboard, warehouse
from aerolake.plans.folders import fresh_folder
from aerolake.sources import files, sinks

log = logging.getLogger(__name__)

SOURCE_TABLES = ("flight_records", "feed_records", "feed_pages", "flight_stream", "airlines", "airports")

# Hub airports of the hub drill-downs.
DEFAULT_HUBS = ("ATL", "LHR")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flight records in raw_flights shape."""
    return cleaning.clean_flights(table(spark, tables_dir, "flight_records"))


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flight records (stg_flights shape)."""
    return cleaning.stage_flights(history(spark, tables_dir))


def _store(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` in a new folder and return the stored table.

    Each call writes a folder of its own, so a result returned earlier is
    never overwritten while it is still being read; the table name moves
    to the newest version.
    """
    spark = df.sparkSession
    sinks.materialize_table(df, name, fresh_folder(spark, "warehouse", name))
    return spark.table(name)


def _stored_mart(spark: SparkSession, d: str, name: str) -> DataFrame | None:
    """The mart ``name`` as stored in the folder, if it is."""
    try:
        return table(spark, d, name)  # Spark logs a warning where there is none
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _build_fct(spark: SparkSession, d: str) -> DataFrame:
    return marts.fct_delays(staged(spark, d), table(spark, d, "airlines"))


def _build_routes(spark: SparkSession, d: str) -> DataFrame:
    return marts.route_performance(staged(spark, d), table(spark, d, "airports"))


def _build_congestion(spark: SparkSession, d: str) -> DataFrame:
    return marts.congestion(staged(spark, d))


def _fct(spark: SparkSession, d: str) -> DataFrame:
    stored = _stored_mart(spark, d, "fct_delays")
    return _build_fct(spark, d) if stored is None else stored


def _routes(spark: SparkSession, d: str) -> DataFrame:
    stored = _stored_mart(spark, d, "mart_route_performance")
    return _build_routes(spark, d) if stored is None else stored


def _cong(spark: SparkSession, d: str) -> DataFrame:
    stored = _stored_mart(spark, d, "mart_congestion")
    return _build_congestion(spark, d) if stored is None else stored


# ------------------------------------------------------------ feed records


def _feed(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "feed_records")


def normalize_carrier(spark: SparkSession, d: str) -> DataFrame:
    """Carrier code of each feed record: airline code, else airline name, else UA; two upper-case characters."""
    feed = _feed(spark, d)
    return feed.select(
        F.col("airline.name").alias("airline_name"),
        F.col("airline.iata").alias("airline_iata"),
        cleaning.normalize_carrier(F.col("airline")).alias("carrier_code"),
    )


def split_schedule(spark: SparkSession, d: str) -> DataFrame:
    """HHMM clock and wall-clock timestamp of each feed record's scheduled departure and arrival."""
    dep, arr = F.col("departure.scheduled"), F.col("arrival.scheduled")
    return _feed(spark, d).select(
        dep.alias("dep_scheduled"),
        iso_clock(dep).alias("dep_time"),
        iso_wall_clock(dep).alias("dep_timestamp"),
        arr.alias("arr_scheduled"),
        iso_clock(arr).alias("arr_time"),
        iso_wall_clock(arr).alias("arr_timestamp"),
    )


def default_delays(spark: SparkSession, d: str) -> DataFrame:
    """Feed delay texts as whole minutes (truncated toward zero; 0 when missing or unreadable)."""
    dep, arr = F.col("departure.delay"), F.col("arrival.delay")
    return _feed(spark, d).select(
        dep.alias("dep_delay_text"),
        cleaning.default_delay(dep).alias("dep_delay"),
        arr.alias("arr_delay_text"),
        cleaning.default_delay(arr).alias("arr_delay"),
    )


def status_flags(spark: SparkSession, d: str) -> DataFrame:
    """Cancelled and diverted flags from each feed record's exact status text."""
    s = F.col("flight_status")
    return _feed(spark, d).select(
        s, cleaning.status_flag(s, "cancelled").alias("cancelled"), cleaning.status_flag(s, "diverted").alias("diverted")
    )


def flatten_feed(spark: SparkSession, d: str) -> DataFrame:
    """Feed records flattened into raw_flights rows, with the feed's defaults and attributed causes."""
    return cleaning.flatten_feed(_feed(spark, d))


def read_feed_pages(spark: SparkSession, d: str) -> DataFrame:
    """Records of the landed API pages, loading only pulls whose pages all succeeded.

    The error pages of the others are stored as table ``failed_feed_pulls``.
    """
    pages = files.read_feed_pages(spark, f"{d.rstrip('/')}/feed_pages.parquet")
    failures = _store(files.page_failures(pages), "failed_feed_pulls")
    failed = failures.count()
    if failed:
        log.warning("%d failed feed pages were set aside in failed_feed_pulls", failed)
    return files.good_records(pages, failures)


def combine_flights(spark: SparkSession, d: str) -> DataFrame:
    """Flattened feed rows and cleaned history rows in one raw_flights bag (no deduplication)."""
    return cleaning.combine_flights(cleaning.flatten_feed(_feed(spark, d)), history(spark, d))


# ------------------------------------------------------- flight-row steps


def pad_clock_times(spark: SparkSession, d: str) -> DataFrame:
    """Raw and zero-padded departure and arrival clock times of each flight row."""
    fr = table(spark, d, "flight_records")
    return fr.select(
        F.col("dep_time").alias("dep_time_raw"),
        pad_hhmm(F.col("dep_time")).alias("dep_time"),
        F.col("arr_time").alias("arr_time_raw"),
        pad_hhmm(F.col("arr_time")).alias("arr_time"),
    )


def build_timestamps(spark: SparkSession, d: str) -> DataFrame:
    """Wall-clock departure and arrival timestamps of each flight row, on its flight date."""
    fr = table(spark, d, "flight_records").select("flight_date", "dep_time", "arr_time")
    return cleaning.build_timestamps(fr)


def attribute_delay(spark: SparkSession, d: str) -> DataFrame:
    """Cause minutes of each live arrival, split from its arrival delay by fixed shares."""
    stream = table(spark, d, "flight_stream").select("arr_delay")
    out = cleaning.attribute_delay(stream)
    return out.select("arr_delay", "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")


def backfill_delay_causes(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned history with rounded fixed-share causes filled in on late rows whose carrier share is 0."""
    return cleaning.backfill_delay_causes(history(spark, d))


def repair_self_routes(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned history with the destination of every self-route replaced."""
    return cleaning.repair_self_routes(history(spark, d))


def stage_flights(spark: SparkSession, d: str) -> DataFrame:
    """Staged flights (stg_flights), also exposed as that view."""
    return sinks.register_view(staged(spark, d), "stg_flights")


def time_buckets(spark: SparkSession, d: str) -> DataFrame:
    """Departure hour, weekday name and Sunday-based weekday number of each staged flight."""
    return marts.time_buckets(staged(spark, d)).select(
        "flight_date", "scheduled_dep_time", "dep_hour", "day_of_week", "day_of_week_num"
    )


def operated_flights(spark: SparkSession, d: str) -> DataFrame:
    """Staged flights that operated: cancelled ones dropped, diverted ones kept."""
    return marts.operated_flights(staged(spark, d))


# ------------------------------------------------------------------- marts


def fct_delays(spark: SparkSession, d: str) -> DataFrame:
    """Daily carrier punctuality mart, stored as table fct_delays."""
    return _store(_build_fct(spark, d), "fct_delays")


def route_performance(spark: SparkSession, d: str) -> DataFrame:
    """Directed route mart with airport attributes, stored as table mart_route_performance."""
    return _store(_build_routes(spark, d), "mart_route_performance")


def congestion(spark: SparkSession, d: str) -> DataFrame:
    """Hour-by-weekday congestion mart of operated flights, stored as table mart_congestion."""
    return _store(_build_congestion(spark, d), "mart_congestion")


def with_airline(spark: SparkSession, d: str) -> DataFrame:
    """Staged flights with their airline's display name."""
    return marts.with_airline(staged(spark, d), table(spark, d, "airlines"))


def with_airports(spark: SparkSession, d: str) -> DataFrame:
    """Staged flights with both airports' name, city, state and coordinates."""
    stg = staged(spark, d).select("flight_date", "carrier_code", "flight_number", "origin_airport", "dest_airport")
    out = marts.with_airports(stg, table(spark, d, "airports"))
    ends = [f"{e}_{a}" for e in ("origin", "dest") for a in ("airport_name", "city", "state", "latitude", "longitude")]
    return out.select("flight_date", "carrier_code", "flight_number", "origin_airport", "dest_airport", *ends)


def flight_star(spark: SparkSession, d: str) -> DataFrame:
    """Flight-grain BI extract: staged flights, origin airport attributes, airline name."""
    return marts.flight_star(staged(spark, d), table(spark, d, "airports"), table(spark, d, "airlines"))


# ------------------------------------------------------------ carrier views


def airline_delay_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Airlines by flight-weighted mean arrival delay, worst first."""
    return reports.airline_delay_ranking(staged(spark, d), table(spark, d, "airlines"))


def hub_drilldown(spark: SparkSession, d: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Airline delay ranking over flights departing from the hub airports."""
    return reports.hub_drilldown(staged(spark, d), table(spark, d, "airlines"), hubs)


def cause_share_long(spark: SparkSession, d: str) -> DataFrame:
    """Per airline and cause: delay minutes and share of the airline's cause total."""
    return reports.cause_share_long(staged(spark, d), table(spark, d, "airlines"))


def hub_cause_share(spark: SparkSession, d: str, hubs=DEFAULT_HUBS) -> DataFrame:
    """Cause shares per airline over flights departing from the hub airports."""
    return reports.hub_cause_share(staged(spark, d), table(spark, d, "airlines"), hubs)


def network_summary(spark: SparkSession, d: str) -> DataFrame:
    """One row of network KPIs from the daily carrier mart."""
    stored = _stored_mart(spark, d, "fct_delays")
    return reports.network_summary(marts.fct_measures(marts.fct_delays_partials(staged(spark, d))) if stored is None else stored)


def delays_by_carrier(spark: SparkSession, d: str) -> DataFrame:
    """Daily carrier mart rolled up by airline, busiest first."""
    return reports.delays_by_carrier(_fct(spark, d))


def cause_breakdown(spark: SparkSession, d: str) -> DataFrame:
    """Each airline's delay causes as percentages of its cause total."""
    return reports.cause_breakdown(reports.delays_by_carrier(_fct(spark, d)))


def carrier_delay_json(spark: SparkSession, d: str) -> DataFrame:
    """One JSON object per airline with nested cause shares, as the carrier API serves it.

    The records are also written as JSON Lines, to a new folder under ``exports/carrier_delay_json``.
    """
    folder = fresh_folder(spark, "exports", "carrier_delay_json")
    return reports.carrier_delay_json(reports.delays_by_carrier(_fct(spark, d)), folder)


def top_carriers(spark: SparkSession, d: str, k: int = 7) -> DataFrame:
    """The k busiest airlines with mean delay and cause shares, for the carrier charts."""
    return reports.top_carriers(reports.delays_by_carrier(_fct(spark, d)), k)


# -------------------------------------------------------------- route views


def route_report(spark: SparkSession, d: str) -> DataFrame:
    """Route mart rows in route-API shape: label and display defaults."""
    return reports.route_report(_routes(spark, d))


def top_routes(spark: SparkSession, d: str, k: int = 25) -> DataFrame:
    """The k busiest directed routes in route-API shape."""
    return reports.top_routes(_routes(spark, d), k)


def to_json_records(spark: SparkSession, d: str) -> DataFrame:
    """The busiest routes as one JSON object per row, null fields kept."""
    return sinks.to_json_records(top_routes(spark, d))


def regional_kpis(spark: SparkSession, d: str, region: str = reports.ALL_REGIONS) -> DataFrame:
    """Flight-weighted KPIs over every route touching the region."""
    return reports.regional_kpis(reports.route_report(_routes(spark, d)), region)


def on_time_band(spark: SparkSession, d: str) -> DataFrame:
    """Each route's on-time band (poor, warning, good) for map colouring."""
    return reports.on_time_band(reports.route_report(_routes(spark, d)))


def route_weight(spark: SparkSession, d: str) -> DataFrame:
    """Each route's line weight on the route map."""
    return reports.route_weight(reports.route_report(_routes(spark, d)))


def filter_region(spark: SparkSession, d: str, region: str = "EU") -> DataFrame:
    """Routes with either end in the region."""
    return reports.filter_region(reports.route_report(_routes(spark, d)), region)


def search_routes(spark: SparkSession, d: str, text: str = "la", region: str = "NA") -> DataFrame:
    """Routes of the region whose codes or cities contain the text."""
    return reports.search_routes(reports.route_report(_routes(spark, d)), text, region)


def mappable_routes(spark: SparkSession, d: str) -> DataFrame:
    """Routes with all four coordinates, with traffic and on-time band."""
    return reports.mappable_routes(_routes(spark, d))


def airport_nodes(spark: SparkSession, d: str) -> DataFrame:
    """Distinct route ends that have coordinates, for map pins."""
    return reports.airport_nodes(_routes(spark, d))


def route_dashboard(spark: SparkSession, d: str, region: str = reports.ALL_REGIONS) -> DataFrame:
    """Dashboard headline KPIs over the busiest 25 routes touching the region."""
    return reports.route_dashboard(_routes(spark, d), region)


def route_map_layers(spark: SparkSession, d: str, region: str = reports.ALL_REGIONS) -> DataFrame:
    """Drawable busiest routes of the region with colour band and line weight."""
    return reports.route_map_layers(_routes(spark, d), region)


# ------------------------------------------------------------ hourly views


def congestion_grid(spark: SparkSession, d: str) -> DataFrame:
    """Congestion cells with zero defaults, ordered by weekday then hour."""
    return reports.congestion_grid(_cong(spark, d))


def hourly_profile(spark: SparkSession, d: str) -> DataFrame:
    """24 hourly rows of operated traffic and mean weekday delay rate."""
    return reports.hourly_profile(spark, _cong(spark, d))


# ----------------------------------------------------------------- quality


def null_violations(spark: SparkSession, d: str, column: str = "carrier_code") -> DataFrame:
    """Staged flights failing the not-null check on ``column``."""
    return quality.null_violations(staged(spark, d), column)


def table_counts(spark: SparkSession, d: str) -> DataFrame:
    """Row count of each source table."""
    return quality.table_counts({t: table(spark, d, t) for t in SOURCE_TABLES})


def build_marts(spark: SparkSession, d: str) -> DataFrame:
    """Stage the cleaned history and store the three marts; report their sizes."""
    wh = warehouse.Warehouse(fresh_folder(spark, "warehouse"))
    airlines, airports = table(spark, d, "airlines"), table(spark, d, "airports")
    built = warehouse.build_marts(history(spark, d), airlines, airports, wh)
    return quality.table_counts(built)


def feed_pull_failures(spark: SparkSession, d: str) -> DataFrame:
    """Error pages of failed API pulls: pull, page and the error's code and message."""
    return files.page_failures(files.read_feed_pages(spark, f"{d.rstrip('/')}/feed_pages.parquet"))


# --------------------------------------------------------------- warehouse


def _all_flights(spark: SparkSession, d: str) -> DataFrame:
    """Feed and history rows with self-routes repaired, as the warehouse stores them."""
    return cleaning.repair_self_routes(combine_flights(spark, d))


def unmatched_codes(spark: SparkSession, d: str) -> DataFrame:
    """Codes that flights use but the hand-kept lookups lack, so a team knows which rows to add."""
    stg = cleaning.stage_flights(_all_flights(spark, d))
    return quality.unmatched_codes(stg, table(spark, d, "airlines"), table(spark, d, "airports"))


def load_api_pulls(spark: SparkSession, d: str) -> DataFrame:
    """Bring landed API pulls into a warehouse that holds the history; the refreshed route mart."""
    wh = warehouse.Warehouse(fresh_folder(spark, "warehouse"))
    warehouse.store_flights(repair_self_routes(spark, d), wh)
    pages = table(spark, d, "feed_pages")
    built = warehouse.load_pulls(spark, pages, table(spark, d, "airlines"), table(spark, d, "airports"), wh)
    return built["mart_route_performance"]


def publish_dashboard(spark: SparkSession, d: str) -> DataFrame:
    """Store the marts over feed and history, and publish the dashboard's JSON documents from them."""
    wh = warehouse.Warehouse(fresh_folder(spark, "warehouse"))
    built = warehouse.build_marts(_all_flights(spark, d), table(spark, d, "airlines"), table(spark, d, "airports"), wh)
    return dashboard.publish_dashboard({name: built[name] for name in warehouse.MART_TABLES}, wh)


def predict_late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """The chance of a late arrival for every live flight, learnt from the flight records.

    The model is stored in a new folder; ``late_arrivals.predict_late_arrivals``
    scores later flights with it without training again.
    """
    path = fresh_folder(spark, "models", "late-arrivals")
    late_arrivals.train_late_arrivals(staged(spark, d), path)
    log.info("late-arrival model stored at %s", path)
    live = cleaning.stream_rows_to_raw(table(spark, d, "flight_stream"))
    return late_arrivals.predict_late_arrivals(cleaning.stage_flights(live), path)
