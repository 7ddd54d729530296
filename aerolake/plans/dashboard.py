"""The JSON documents that the dashboard loads, published from the stored marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators import reports
from aerolake.plans.warehouse import Warehouse
from aerolake.sources import sinks

BUSIEST_ROUTES = 25


def document_records(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Every record of the four documents with its position, counted from 1."""
    carriers = reports.delays_by_carrier(marts["fct_delays"])
    documents = {
        "summary": sinks.to_json_records(reports.network_summary(marts["fct_delays"])),
        "delays_by_carrier": reports.carrier_delay_json(carriers),
        "route_performance": sinks.to_json_records(reports.top_routes(marts["mart_route_performance"], BUSIEST_ROUTES)),
        "congestion": sinks.to_json_records(reports.congestion_grid(marts["mart_congestion"])),
    }
    records = None
    for name, report in documents.items():
        # The ids ascend in the order of the report.
        part = report.select(F.lit(name).alias("document"), F.monotonically_increasing_id().alias("at"), "record")
        records = part if records is None else records.unionByName(part)
    position = F.row_number().over(Window.partitionBy("document").orderBy("at"))
    return records.select("document", position.alias("position"), "record")


def publish_dashboard(marts: Mapping[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Replace the four documents in the warehouse; return their records.

    Table ``dashboard_documents`` holds each document as one line of JSON text:
    ``summary`` an object, the others arrays.  The four are replaced together,
    so a reader never mixes two states of the warehouse.  The documents are
    small: a row per airline, the busiest routes and the cells of a week.
    """
    sinks.materialize_table(document_records(marts), "dashboard_records", wh.path("dashboard_records"))
    records = next(iter(marts.values())).sparkSession.table("dashboard_records")
    listed = F.array_join(F.array_sort(F.collect_list(F.struct("position", "record")))["record"], ",")
    documents = records.groupBy("document").agg(listed.alias("listed"))
    text = F.when(F.col("document") == "summary", F.col("listed")).otherwise(F.concat(F.lit("["), "listed", F.lit("]")))
    sinks.materialize_table(
        documents.select(text.alias("value"), "document"),
        "dashboard_documents",
        wh.path("dashboard_documents"),
        fmt="text",
        partition_by=["document"],
    )
    return records
