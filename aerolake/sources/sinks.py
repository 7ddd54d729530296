"""Writers: Parquet datasets, catalog tables, views, CSV exports and JSON.

A stored table is a view, in the session catalog, of the newest version of its
data.  Replacing it writes another version and then replaces the view, which is
one change of the catalog: a reader finds the old rows or the new ones, and
always one of them.  Row counts are taken with ``DataFrame.observe`` while the
data is written, so no second pass over the output is needed.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _gathered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Bring the rows of a partition together, so that it is written in few files.

    Adaptive execution splits large partitions over several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, metrics: Mapping[str, Column] | None = None
) -> int | dict:
    """Overwrite the Parquet dataset at ``path``; returns the rows written.

    ``partition_by`` (for example ``["flight_date"]``) lays the dataset out
    for partition pruning on large facts.  With ``metrics`` (aggregates
    observed in the same pass as the write) a dict of ``rows`` and each
    metric is returned instead.
    """
    obs = Observation("write_parquet")
    metrics_of = [m.alias(k) for k, m in (metrics or {}).items()]
    observed = _gathered(df, partition_by).observe(obs, F.count(F.lit(1)).alias("rows"), *metrics_of)
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return dict(obs.get) if metrics is not None else int(obs.get["rows"])


# Versions of a table kept on disk.  The oldest is written over, so a reader has two replacements' time to finish.
KEPT_VERSIONS = 3


def next_version(spark: SparkSession, name: str) -> int:
    """The version to write next for table ``name``: never the one that readers find now."""
    if not spark.catalog.tableExists(name):
        return 0
    now = spark.sql(f"SHOW TBLPROPERTIES `{name}` ('version')").first()["value"]
    return (int(now) + 1) % KEPT_VERSIONS if now.isdigit() else 0


def point_table(spark: SparkSession, name: str, version: int, query: str) -> None:
    """Let table ``name`` show the rows of ``query`` from now on."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` TBLPROPERTIES ('version' = '{version}') AS {query}")


def materialize_table(
    df: DataFrame, name: str, path: str, fmt: str = "parquet", partition_by: list[str] | None = None
) -> int:
    """Create or replace table ``name``, stored in a version folder below ``path``; returns its rows.

    The new data is complete before readers find it.  A failed build leaves
    the old table as it was.
    """
    spark = df.sparkSession
    version = next_version(spark, name)
    folder = f"{path}/v{version}"
    observed, obs = _observed(_gathered(df, partition_by), f"materialize_{name}")
    observed.write.format(fmt).mode("overwrite").partitionBy(*partition_by or []).save(folder)
    point_table(spark, name, version, f"SELECT * FROM {fmt}.`{folder}`")
    return int(obs.get["rows"])


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as temp view ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


# CSV layout shared by exports: header, null as an empty field, quotes
# escaped by doubling, wall-clock timestamps without fractions or zones.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

EXPORT_STATUS = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
    ]
)


# Rows of one compressed export file, which readers cannot split.
COMPRESSED_FILE_ROWS = 1_000_000


def export_csv(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    out_dir: str,
    concurrent: int = 4,
    compressed: Collection[str] = (),
) -> DataFrame:
    """Export each table as a headered CSV folder ``out_dir/<name>``.

    Each table is written by the executors in parallel parts; integers stay
    integers.  Up to ``concurrent`` tables are written at once, so small
    marts do not wait behind the large staging table.  The files of tables
    named in ``compressed`` are gzip-compressed.  A failing table is
    reported as ``failed`` and does not stop the others.  Returns one status
    row per table, in the order given.
    """

    def export(name: str, df: DataFrame) -> tuple[str, str, int | None]:
        try:
            observed, obs = _observed(df, f"export_{name}")
            writer = observed.write.mode("overwrite").options(**CSV_EXPORT_OPTIONS)
            if name in compressed:
                writer = writer.options(compression="gzip", maxRecordsPerFile=COMPRESSED_FILE_ROWS)
            writer.csv(f"{out_dir}/{name}")
            return (name, "ok", int(obs.get["rows"]))
        except Exception as exc:  # one failed export must not stop the rest
            log.warning("export of %s failed: %s", name, exc)
            return (name, "failed", None)

    status = run_concurrently([lambda n=n, d=d: export(n, d) for n, d in tables.items()], concurrent)
    return spark.createDataFrame(status, EXPORT_STATUS)


def run_concurrently(tasks, concurrent: int = 4) -> list:
    """Run independent Spark writes from a few threads; results in task order.

    Spark schedules jobs submitted from several threads side by side, which
    keeps the cluster busy when each write alone needs only a few tasks.
    """
    if concurrent <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=concurrent) as pool:
        return list(pool.map(lambda t: t(), tasks))


# Marks a quoted empty field while reading, so that it stays an empty string
# instead of becoming null like an unquoted empty field.
_EMPTY_MARK = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export folder back with its declared schema.

    An unquoted empty field reads as null and a quoted one (``""``) as the
    empty string, so both survive the round trip.
    """
    df = spark.read.schema(schema).options(**CSV_EXPORT_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def to_json_records(df: DataFrame, path: str | None = None) -> DataFrame:
    """One JSON object per row, null fields kept as JSON null.

    Keys are the column names.  With ``path`` the rows are also written as
    JSON Lines there.  Row order follows the input's when it is ordered.
    """
    out = df.select(
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias("record")
    )
    if path is not None:
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return out
