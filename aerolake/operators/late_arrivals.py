"""The chance that a flight arrives late, as known when it departs.

A logistic model learns from flight history.  Its inputs are the route, the
carrier, the weekday, the departure hour and the departure delay.  The delay
goes in by bands, since the chance of a late arrival does not rise evenly
with it.  A missing or unknown value just adds nothing to the score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.causes import LATE_AFTER_MINUTES
from aerolake.operators.marts import dep_hour

# Departure delays beyond these minutes count as these; a band spans BAND_MINUTES.
EARLIEST, LATEST, BAND_MINUTES = -30, 180, 3

INPUTS = ("carrier", "origin", "dest", "weekday", "hour", "delay_band")
# Slots for the distinct input values; values that share a slot share a weight.
FEATURE_SLOTS = 1 << 14

SCORED_COLUMNS = (
    "flight_date", "carrier_code", "flight_number", "origin_airport", "dest_airport", "scheduled_dep_time",
    "dep_delay_mins", "arr_delay_mins", "is_diverted",
)


def departure_inputs(stg: DataFrame) -> DataFrame:
    """``stg`` with the model's inputs, all text, added under ``INPUTS``."""
    delay = F.greatest(F.lit(EARLIEST), F.least(F.lit(LATEST), F.col("dep_delay_mins")))
    band = F.when(F.col("dep_delay_mins").isNotNull(), F.floor(delay / BAND_MINUTES))
    return stg.withColumns(
        {
            "carrier": F.col("carrier_code"),
            "origin": F.col("origin_airport"),
            "dest": F.col("dest_airport"),
            "weekday": F.dayofweek("flight_date").cast("string"),
            "hour": dep_hour(F.col("scheduled_dep_time")).cast("string"),
            "delay_band": band.cast("string"),
        }
    )


def train_late_arrivals(stg: DataFrame, path: str, late_after: int = LATE_AFTER_MINUTES) -> None:
    """Learn from the staged flights that arrived where planned and store the model at ``path``.

    Flights that agree in all inputs are counted first and learnt as one
    weighted example each, so the passes of the fit read counts, not flights.
    Raises ``ValueError`` if no flight has an arrival delay to learn from.
    """
    flown = stg.where(~F.col("is_cancelled") & ~F.col("is_diverted") & F.col("arr_delay_mins").isNotNull())
    counts = (
        departure_inputs(flown)
        .groupBy(*INPUTS)
        .agg(F.count_if(F.col("arr_delay_mins") > late_after).alias("late"), F.count(F.lit(1)).alias("flights"))
    )
    outcomes = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("late").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("flights") - F.col("late")).cast("double").alias("weight")),
    )
    examples = counts.select(*INPUTS, F.inline(outcomes)).where("weight > 0").persist()
    try:
        if examples.isEmpty():
            raise ValueError("no flown flight with an arrival delay to learn from")
        hasher = FeatureHasher(inputCols=list(INPUTS), outputCol="features", numFeatures=FEATURE_SLOTS)
        model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40, standardization=False)
        Pipeline(stages=[hasher, model]).fit(examples).write().save(path)
    finally:
        examples.unpersist()


def predict_late_arrivals(stg: DataFrame, path: str) -> DataFrame:
    """``late_probability`` of every staged flight that is not cancelled, by the model stored at ``path``.

    Works on a table and on a stream.  Repeated rows stay.
    """
    model = PipelineModel.load(path)
    scored = model.transform(departure_inputs(stg.where(~F.col("is_cancelled"))))
    return scored.select(*SCORED_COLUMNS, vector_to_array("probability")[1].alias("late_probability"))
