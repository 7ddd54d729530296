"""Licence scan by diagonal voting.

Every pair of neighbouring words in a document is joined to the places where
the same pair stands in a licence template.  A copied template shows up as
many hits with the same offset between document and template position, its
diagonal.  Diagonals are counted and neighbouring ones merged (a word was added
or left out).  A merged span is verified: only hits that follow each other in
the document as in the template count, less a little for each word between
diagonals.  It is accepted when enough of the template is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.license_templates import NAMES, NOTICES
from aerolake.llm.tables import ascii_lower, read_table

# Letters (A-Z included), digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Words that may be added or missing at one place of a notice, what each costs in word pairs, and the share a notice needs.
SLACK = 5
GAP_COST = 0.25
MIN_SHARE = 0.7


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_pairs(df: DataFrame, words_column: str, *keep: str) -> DataFrame:
    """One row per pair of neighbouring words, with its position from 0."""
    w = F.col(words_column)
    following = F.slice(w, 2, F.greatest(F.size(w), F.lit(1)))
    return df.select(*keep, F.posexplode(F.arrays_zip(w.alias("first"), following.alias("second"))).alias("pos", "pair")).select(
        *keep, "pos", F.col("pair")["first"].alias("first"), F.col("pair")["second"].alias("second")
    ).where(F.col("second").isNotNull())


def pair_hash(first: Column, second: Column) -> Column:
    return F.xxhash64(F.lower(first), F.lower(second))


def template_pairs(spark: SparkSession) -> DataFrame:
    """The word pairs of all templates: a fixed table of a few hundred rows."""
    rows = [(i, label, i < len(NAMES), text.lower()) for i, (label, text) in enumerate((*NAMES, *NOTICES))]
    templates = spark.createDataFrame(rows, "template int, label string, is_name boolean, text string").withColumn(
        "words", words(F.col("text"))
    ).withColumn("n_pairs", F.size("words") - 1)
    return word_pairs(templates, "words", "template", "label", "is_name", "n_pairs").select(
        "template",
        "label",
        "is_name",
        "n_pairs",
        F.col("pos").alias("template_pos"),
        F.col("first").alias("template_first"),
        F.col("second").alias("template_second"),
        pair_hash(F.col("first"), F.col("second")).alias("hash"),
    )


def best_chain(hits: Column, n_pairs: Column) -> Column:
    """The best chain of ``hits`` that stand in template order, as ``value``, ``start`` and ``end``.

    ``hits`` is an array of ``pos`` (in the document) and ``at`` (in the template), sorted.
    A chain is worth its hits, less ``GAP_COST`` for each word added or missing between two.
    """

    def follow(state: Column, hit: Column) -> Column:
        def drift(p: Column) -> Column:
            return F.abs(hit["pos"] - hit["at"] - p["pos"] + p["at"])

        before = F.filter(
            state["recent"], lambda p: (p["pos"] < hit["pos"]) & (p["at"] < hit["at"]) & (drift(p) <= SLACK)
        )
        longer = F.transform(
            before, lambda p: F.struct((p["value"] + 1 - GAP_COST * drift(p)).alias("value"), p["start"].alias("start"))
        )
        alone = F.array(F.struct(F.lit(1.0).alias("value"), hit["pos"].alias("start")))
        near = F.filter(state["recent"], lambda p: p["pos"] >= hit["pos"] - n_pairs - SLACK)

        def with_hit(chain: Column) -> Column:
            ended = F.struct(chain["value"].alias("value"), chain["start"].alias("start"), (hit["pos"] + 1).alias("end"))
            here = F.struct(chain["value"].alias("value"), chain["start"].alias("start"), hit["pos"].alias("pos"), hit["at"].alias("at"))
            return F.struct(
                F.array_max(F.array(state["best"], ended)).alias("best"), F.concat(near, F.array(here)).alias("recent")
            )

        return F.transform(F.array(F.array_max(F.concat(alone, longer))), with_hit)[0]

    nothing = F.from_json(
        F.lit('{"best": {"value": 0, "start": 0, "end": 0}, "recent": []}'),
        "best struct<value: double, start: int, end: int>, recent array<struct<value: double, start: int, pos: int, at: int>>",
    )
    return F.aggregate(hits, nothing, follow)["best"]


def license_spans(docs: DataFrame) -> DataFrame:
    """Spans of ``docs`` (``doc_id``, ``text_hash``, ``words``) that follow a template.

    One row per span: ``label``, ``is_name``, ``share`` of the template's pairs
    that stand in order, ``start`` and ``end`` (first and last word).  Names need
    every pair in place; for notices neighbouring diagonals count as one span.
    """
    key = ["doc_id", "text_hash"]
    pairs = word_pairs(docs, "words", *key)
    hits = pairs.withColumn("hash", pair_hash(F.col("first"), F.col("second"))).join(
        F.broadcast(template_pairs(docs.sparkSession)), "hash"
    )
    same = (ascii_lower(F.col("first")) == F.col("template_first")) & (ascii_lower(F.col("second")) == F.col("template_second"))
    place = [*key, "template", "label", "is_name", "n_pairs"]
    diagonals = (
        hits.where(same)
        .withColumn("diagonal", F.col("pos") - F.col("template_pos"))
        .groupBy(*place, "diagonal")
        .agg(F.collect_set("template_pos").alias("covered"))
    )
    in_order = Window.partitionBy(*key, "template").orderBy("diagonal")
    apart = F.col("is_name") | (F.col("diagonal") - F.lag("diagonal", 1, -(2**30)).over(in_order) > SLACK)
    hits_of = F.transform("covered", lambda at: F.struct((F.col("diagonal") + at).alias("pos"), at.alias("at")))
    # One diagonal is in order as it is.
    straight = F.struct(
        F.size("hits").cast("double").alias("value"), F.array_min("hits")["pos"].alias("start"), (F.array_max("hits")["pos"] + 1).alias("end")
    )
    return (
        diagonals.withColumn("span", F.sum(apart.cast("int")).over(in_order))
        .groupBy(*place, "span")
        .agg(F.array_sort(F.flatten(F.collect_list(hits_of))).alias("hits"), F.count("*").alias("n_diagonals"))
        .withColumn("best", F.when(F.col("n_diagonals") == 1, straight).otherwise(best_chain(F.col("hits"), F.col("n_pairs"))))
        .select(*key, "label", "is_name", (F.col("best.value") / F.col("n_pairs")).alias("share"), "best.start", "best.end")
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence names and notices in every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of licence names),
    ``first_word`` and ``last_word`` (smallest and largest start of those, null
    without any), ``base_labels`` (of names), ``labels`` (of notices too) and
    ``score``, the best share of any template.  A null text is empty.
    Repeated rows give repeated results; other columns are ignored.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    spans = license_spans(rows)
    name = F.col("is_name") & (F.col("share") == 1)

    def labels(wanted: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(wanted, F.col("label")))), ",")

    found = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.count_if(name).alias("n_base"),
        F.min(F.when(name, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(name, F.col("start"))).cast("long").alias("last_word"),
        labels(name).alias("base_labels"),
        labels(name | (~F.col("is_name") & (F.col("share") >= MIN_SHARE))).alias("labels"),
        F.max("share").alias("score"),
    )
    counted = rows.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence scan of all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
