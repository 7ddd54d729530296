"""Line deduplication with levelled sorted runs of line hashes.

Documents arrive in batches, largest ids first.  A batch counts the
documents that hold each line, merge-anti-joins the stored runs to leave
out lines already settled there, and adds the rest as a sorted run of its
own.  When a level holds ``FAN_OUT`` runs they are compacted into one run
of the next level.  The runs are bucketed by line hash, so these merges
never shuffle what is already stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.tables import BLANKS, ascii_lower, read_table, shared_folder, stored

FAN_OUT = 3
BATCHES = 4
KEY = ["line_a", "line_b"]


def line_key(line: Column) -> Column:
    """A line without surrounding white space, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def key_hashes(key: Column) -> list[Column]:
    """128 bits of hash in two columns: collisions stay out of reach of any corpus."""
    return [F.xxhash64(key).alias("line_a"), F.xxhash64(F.lit(1), key).alias("line_b")]


class LineRuns:
    """Sorted runs of ``(line hash, n_docs, keeper)``, in levels.

    ``keeper`` is the largest id of a document that holds the line.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fan_out: int = FAN_OUT):
        self.spark, self.min_docs, self.fan_out = spark, min_docs, fan_out
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def _write(self, run: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        path = shared_folder(self.spark, "line-runs")
        (
            run.repartition(self.buckets, *KEY)
            .write.bucketBy(self.buckets, *KEY)
            .sortBy(*KEY)
            .option("path", path)
            .saveAsTable(name)
        )
        return self.spark.table(name)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct ``(doc_id, line hash)`` rows.

        Batches must come in descending order of ``doc_id``: a line that a
        run already counts in ``min_docs`` documents has its keeper there.
        """
        own = lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        for run in (r for level in self.levels for r in level):
            own = own.join(run.where(F.col("n_docs") >= self.min_docs).hint("merge"), KEY, "left_anti")
        self._place(self._write(own), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_out:
            merged = self._merge(self.levels[level])
            self.levels[level] = []
            self._place(self._write(merged), level + 1)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        """Merge-join runs into one: counts add up and the largest keeper stays."""
        merged = runs[0]
        for run in runs[1:]:
            other = run.select(*KEY, F.col("n_docs").alias("more_docs"), F.col("keeper").alias("other_keeper"))
            merged = merged.join(other.hint("merge"), KEY, "full_outer").select(
                *KEY,
                (F.coalesce("n_docs", F.lit(0)) + F.coalesce("more_docs", F.lit(0))).alias("n_docs"),
                F.greatest("keeper", "other_keeper").alias("keeper"),
            )
        return merged

    def repeated(self) -> DataFrame:
        """Lines held by at least ``min_docs`` documents, with their keeper."""
        return self._merge([r for level in self.levels for r in level]).where(F.col("n_docs") >= self.min_docs)


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = BATCHES) -> DataFrame:
    """Per document, the hashes of the lines it loses.

    Returns ``doc_id`` and ``lost``, an array of hash pairs, for documents
    that lose a line.
    """
    spark = docs.sparkSession
    lines = (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", F.explode(F.split("text", "\n", -1)).alias("line"))
        .select("doc_id", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", *key_hashes(F.col("key")))
        .distinct()
    )
    lines = stored(lines, "line-keys")
    cuts = [i / batches for i in range(1, batches)]
    bounds = lines.select(F.percentile_approx("doc_id", cuts, 1000)).first()[0] or []
    runs = LineRuns(spark, min_docs)
    upper = None
    for low in [*sorted(set(bounds), reverse=True), None]:
        batch = lines if upper is None else lines.where((F.col("doc_id") <= upper) | F.col("doc_id").isNull())
        runs.add(batch if low is None else batch.where(F.col("doc_id") > low))
        upper = low
    repeated = stored(runs.repeated(), "repeated-lines")
    return (
        lines.join(repeated, KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*KEY)).alias("lost"))
    )


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that many documents share, except in the last document.

    A line of at least ``min_chars`` characters (white space at both ends and
    the case of A-Z ignored) found in ``min_docs`` or more documents stays
    only in the document with the largest ``doc_id``.  Returns ``doc`` (the
    input row as a struct), ``n_lines`` before dropping, ``n_dropped`` and
    ``kept_text``.  A null or empty text is one empty line.  Rows that share
    a ``doc_id`` are one document and lose the same lines; rows without an id
    are one document that comes before all others.
    """
    lost = repeated_lines(docs, min_chars, min_docs).withColumnRenamed("doc_id", "lost_id")
    rows = docs.select(F.struct("*").alias("doc"))
    lines = F.split(F.coalesce(F.col("doc.text"), F.lit("")), "\n", -1)
    stays = F.filter(lines, lambda line: ~F.array_contains(F.col("lost"), F.struct(*key_hashes(line_key(line)))))
    return (
        rows.join(lost.hint("shuffle_hash"), F.col("doc.doc_id").eqNullSafe(F.col("lost_id")), "left")
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("stays", F.when(F.col("lost").isNotNull(), stays))
        .select(
            "doc",
            "n_lines",
            F.coalesce(F.col("n_lines") - F.size("stays"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("stays").isNull(), F.coalesce(F.col("doc.text"), F.lit("")))
            .otherwise(F.array_join("stays", "\n"))
            .alias("kept_text"),
        )
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines counted and dropped in every document, with a digest of the rest."""
    deduped = dedup_lines(read_table(spark, tables_dir, "documents"))
    return deduped.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
