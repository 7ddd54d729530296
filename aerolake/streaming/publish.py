"""Atomic publication of versions of small result tables, in bounded space.

A publisher (one per running stream) writes each version of its tables to
the next slot of a ring, and then a commit that names the version to a slot
of its own.  Readers take the newest commit: of the run that started last,
the version written last.

* Readers never see a half-written table, and always find a commit: one is
  written only after its tables are complete, and replaces only the oldest
  of the run, never the one in use.
* Tables published together (the marts of one micro-batch) are always read
  at the same batch.
* Space stays bounded: ``keep`` versions per table and run, however long the
  stream runs.  A publisher overwrites only what it wrote itself.

A replayed micro-batch is published again with the same result.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
# An hour of micro-batches ten seconds apart: the time a reader has to finish with a version.
DEFAULT_KEEP = 360
_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
    ]
)


class Publisher:
    """Publishes the micro-batches of one stream run under ``root``.

    Runs are ordered by their start, so a restarted stream takes over from
    the run before it, with the same checkpoint or a new one.  A reader must
    finish reading a version within ``keep`` micro-batches.
    """

    def __init__(self, root: str, keep: int = DEFAULT_KEEP):
        if keep < 2:
            raise ValueError("keep must be at least 2")
        self.root = root
        self.keep = keep
        self.run = f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self.versions = 0

    def __call__(self, tables: Mapping[str, DataFrame], batch_id: int) -> None:
        spark = next(iter(tables.values())).sparkSession
        slot = f"slot-{self.versions % self.keep:04d}"
        rows = []
        for name, df in tables.items():
            path = f"{self.root}/{name}/{self.run}/{slot}"
            df.write.mode("overwrite").parquet(path)  # this run's own slot, last used keep versions ago
            rows.append((self.run, self.versions, int(batch_id), name, path))
        commit = spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
        commit.write.mode("overwrite").parquet(f"{self.root}/{COMMITS}/{self.run}/{slot}")
        self.versions += 1


def publish(tables: Mapping[str, DataFrame], root: str, batch_id: int) -> None:
    """Publish ``tables`` once, as a run of its own."""
    Publisher(root)(tables, batch_id)


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest committed version of ``table`` under ``root``."""
    try:
        commits = (
            spark.read.schema(_COMMIT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("ignoreMissingFiles", "true")
            .parquet(f"{root}/{COMMITS}")
        )
    except AnalysisException as exc:
        raise FileNotFoundError(f"nothing has been published under {root}") from exc
    newest = F.max(F.struct("run", "version", "path")).alias("newest")
    row = commits.where(F.col("table_name") == table).agg(newest).first()["newest"]
    if row is None:
        raise FileNotFoundError(f"nothing has been published as {table} under {root}")
    return spark.read.parquet(row["path"])
