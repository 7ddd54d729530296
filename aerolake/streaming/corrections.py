"""Live marts that stay right when earlier arrivals are corrected or withdrawn.

A correction names its arrival by landing time, carrier and flight number.
So an arrival and all its corrections belong to one landing day, and the
marts' additive partials are kept per landing day.  A micro-batch stores its
arrivals and corrections, builds the partials of just the days it touches
again, and adds up the days.  Old values need no undoing, the order in
which arrivals and corrections come in does not matter, and a correction that is
early waits in its day until the arrival comes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.operators import marts
from aerolake.operators.cleaning import stage_flights, stream_rows_to_raw
from aerolake.streaming.live import DEFAULT_TRIGGER, LIVE_MARTS
from aerolake.streaming.publish import Publisher

ARRIVAL_KEY = ("received_at", "carrier", "flight_num")
CORRECTED = ("dep_delay", "arr_delay", "cancelled", "diverted")
DAY = "received_day"


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Correction files under ``path`` as a stream, with the declared schema."""
    return spark.readStream.schema(schemas.FLIGHT_CORRECTIONS).parquet(path)


def correct_arrivals(arrivals: DataFrame, corrections: DataFrame) -> DataFrame:
    """``arrivals`` as their last corrections leave them.

    The correction with the greatest id counts, for every copy of its arrival;
    null keys equal each other.  Withdrawn arrivals are left out, others take
    the corrected values, nulls too.
    """
    fix = F.max_by(F.struct("withdrawn", *CORRECTED), "correction_id").alias("fix")
    last = corrections.groupBy(*[F.col(k).alias(f"of_{k}") for k in ARRIVAL_KEY]).agg(fix)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in ARRIVAL_KEY])
    values = {c: F.when(F.col("fix").isNotNull(), F.col(f"fix.{c}")).otherwise(F.col(c)) for c in CORRECTED}
    kept = arrivals.join(last, same, "left").where(F.coalesce(~F.col("fix.withdrawn"), F.lit(True)))
    return kept.withColumns(values).select(*arrivals.columns)


def start_corrected_marts(
    arrivals: DataFrame,
    corrections: DataFrame,
    history: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep all three marts equal to a batch build over history plus the corrected arrivals.

    ``history`` comes from :func:`aerolake.streaming.live.history_all_partials`;
    history is never corrected.  The marts are published together under
    ``out_root``, which also holds the rows and partials of every landing day.
    A new checkpoint needs a new ``out_root``.
    """
    spark = arrivals.sparkSession
    publisher = Publisher(out_root)
    keys = ["grouping_set", *marts.all_mart_keys()]
    sources = {"arrivals": arrivals, "corrections": corrections}
    # Both streams in one query, so that a micro-batch covers both.
    both = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [df.select(F.to_date("received_at").alias(DAY), F.struct(*df.columns).alias(name)) for name, df in sources.items()],
    )

    def stored_rows(name: str, days: list) -> DataFrame:
        schema = f"{DAY} date, batch_id long"
        for field in sources[name].schema:
            schema += f", `{field.name}` {field.dataType.simpleString()}"
        return spark.read.schema(schema).parquet(f"{out_root}/{name}").where(F.col(DAY).isin(days)).drop("batch_id")

    def write(df: DataFrame, name: str, *parts: str) -> None:
        # A replayed micro-batch replaces what its first run wrote.
        balanced = df.hint("rebalance", DAY)
        balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{out_root}/{name}")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name in sources:
                rows = batch.where(F.col(name).isNotNull()).select(DAY, F.lit(batch_id).cast("long").alias("batch_id"), f"{name}.*")
                write(rows, name, DAY, "batch_id")
            days = [r[0] for r in batch.select(DAY).distinct().collect()]
        finally:
            batch.unpersist()
        corrected = correct_arrivals(stored_rows("arrivals", days), stored_rows("corrections", days).drop(DAY))
        partials = marts.all_mart_partials(stage_flights(stream_rows_to_raw(corrected, (DAY,)), (DAY,)), by=(DAY,))
        # A row of no mart for every day, so that a day without arrivals left replaces its old partials too.
        marks = spark.createDataFrame([(d, -1) for d in days], f"{DAY} date, grouping_set long")
        write(partials.unionByName(marks, allowMissingColumns=True), "partials", DAY)

        live = spark.read.schema(partials.schema).parquet(f"{out_root}/partials").drop(DAY)
        merged = marts.merge_partials(live.unionByName(history), keys).persist()
        try:
            publisher({m: marts.finish(m, marts.mart_partials_of(merged, m), airlines, airports) for m in LIVE_MARTS}, batch_id)
        finally:
            merged.unpersist()

    return both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh).trigger(**trigger).start()
