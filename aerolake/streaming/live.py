"""Live arrivals: ingest into the fact folder, a running count, live marts.

* ``start_stream_ingest`` appends every arriving row, with attributed
  causes, to a Parquet fact folder.  The file sink's commit log and the
  checkpoint make each row land exactly once across restarts.
* ``start_live_count`` keeps a checkpointed running count.
* ``start_stream_mart`` keeps one mart equal to a batch rebuild over
  history plus every arrival.  The stream is reduced to the mart's additive
  partials in complete mode (Spark's state store holds one row per group,
  so late rows of any age are counted and nothing is dropped); after each
  micro-batch the state is added to the history partials, finished and
  published as a new version.
* ``start_stream_marts`` does the same for all three marts with one query:
  one read of the stream, one state store (grouping sets), and one commit
  per micro-batch for the three marts' versions.

* A mart's query also refreshes the reports it is given, after every
  micro-batch and from the mart just finished (:class:`LiveReport`).
* ``start_hub_congestion`` compares live departures with what is usual.

Mart versions are published with :mod:`aerolake.streaming.publish`, in bounded
space, and read with ``read_published``.  No watermark is used: dropping
late rows would change the marts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.operators import marts
from aerolake.operators.cleaning import stage_flights, stream_rows_to_raw
from aerolake.operators.reports import hub_congestion
from aerolake.sources.sinks import materialize_table
from aerolake.streaming.publish import Publisher

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
AVAILABLE_NOW = {"availableNow": True}


def read_flight_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Live arrival files under ``path`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.FLIGHT_STREAM).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def start_stream_ingest(
    stream: DataFrame, fact_path: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append arriving flights, causes attributed, to the Parquet folder ``fact_path``.

    Keep ``fact_path`` apart from batch history: the file sink's metadata
    log hides files it did not write.
    """
    return (
        stream_rows_to_raw(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", fact_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


LIVE_COUNT = "live_count"


def start_live_count(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Checkpointed running count of streamed rows, published as ``live_count``."""
    counts = stream.agg(F.count(F.lit(1)).cast("long").alias("live_streamed_count"))
    publisher = Publisher(out_root)
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: publisher({LIVE_COUNT: df}, batch_id))
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class LiveReport:
    """A report that is derived from a mart and stored as table ``name`` after every micro-batch.

    With ``fmt="text"`` its one column is written line by line, for example as JSON lines.
    """

    name: str
    derive: Callable[[DataFrame], DataFrame]
    fmt: str = "parquet"


# The marts a live stream can keep current.
LIVE_MARTS = tuple(marts.MART_KEYS)


def start_stream_mart(
    mart: str,
    stream: DataFrame,
    history_partials: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict = DEFAULT_TRIGGER,
    reports: Sequence[LiveReport] = (),
) -> StreamingQuery:
    """Keep ``mart`` equal to a batch build over history plus all arrivals.

    Versions are published under ``out_root`` as table ``mart``.  The
    ``reports`` are tables in the catalog, replaced after every micro-batch;
    their data lies under ``out_root`` too.

    ``history_partials`` are the mart's partials over the history rows,
    computed once (see :func:`history_partials`) and stored, so a
    micro-batch costs one row per group, not a pass over history.
    """
    live = marts.partials(stage_flights(stream_rows_to_raw(stream)), mart)
    publisher = Publisher(out_root)

    def refresh(state: DataFrame, batch_id: int) -> None:
        merged = marts.merge_partials(state.unionByName(history_partials), marts.MART_KEYS[mart])
        finished = marts.finish(mart, merged, airlines, airports).persist()
        try:
            publisher({mart: finished}, batch_id)
            for report in reports:
                materialize_table(report.derive(finished), report.name, f"{out_root}/{report.name}", report.fmt)
        finally:
            finished.unpersist()

    return (
        live.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(refresh)
        .trigger(**trigger)
        .start()
    )


def history_partials(mart: str, history_raw: DataFrame, path: str) -> DataFrame:
    """Store ``mart``'s partials over history rows at the new folder ``path``; read them back."""
    marts.partials(stage_flights(history_raw), mart).write.mode("errorifexists").parquet(path)
    return history_raw.sparkSession.read.parquet(path)


def history_all_partials(history_raw: DataFrame, path: str) -> DataFrame:
    """Store the partials of all three marts over history rows at the new folder ``path``."""
    marts.all_mart_partials(stage_flights(history_raw)).write.mode("errorifexists").parquet(path)
    return history_raw.sparkSession.read.parquet(path)


def start_stream_marts(
    stream: DataFrame,
    history: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict = DEFAULT_TRIGGER,
    names: tuple[str, ...] = LIVE_MARTS,
) -> StreamingQuery:
    """Keep the marts ``names`` current with one streaming query.

    The stream is read once and reduced to the partials of every mart at
    once (grouping sets), so one state store holds all groups.  After each
    micro-batch the state is added to ``history`` (from
    :func:`history_all_partials`); the marts are finished and published
    under ``out_root`` in one commit, so readers see them at the same batch.
    """
    live = marts.all_mart_partials(stage_flights(stream_rows_to_raw(stream)))
    keys = ["grouping_set", *marts.all_mart_keys()]
    publisher = Publisher(out_root)

    def refresh(state: DataFrame, batch_id: int) -> None:
        merged = marts.merge_partials(state.unionByName(history), keys).persist()
        try:
            finished = {m: marts.finish(m, marts.mart_partials_of(merged, m), airlines, airports) for m in names}
            publisher(finished, batch_id)
        finally:
            merged.unpersist()

    return (
        live.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(refresh)
        .trigger(**trigger)
        .start()
    )


HUB_CONGESTION = "hub_congestion"


def start_hub_congestion(
    stream: DataFrame, usual: DataFrame, out_root: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Keep table ``hub_congestion`` current: live departures by date, hour and airport beside the usual late rate.

    ``usual`` is a stored congestion mart.  A late arrival counts for its own date.
    """
    cells = marts.hub_cells(stage_flights(stream_rows_to_raw(stream)))

    def refresh(state: DataFrame, batch_id: int) -> None:
        materialize_table(hub_congestion(state, usual), HUB_CONGESTION, f"{out_root}/{HUB_CONGESTION}")

    return (
        cells.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(refresh)
        .trigger(**trigger)
        .start()
    )
