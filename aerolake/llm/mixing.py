"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A document's expected number
of copies is its source's target over its source's size: the whole part is
certain, and the fraction is the probability of one more copy.  Documents
are ranked by ``odds(u) / odds(fraction)`` with ``u`` a random number drawn
from the document's id, and the lowest ranks are taken until the source's
words are used up.  That gives a sample of fixed size in words, whatever
the document lengths, and the same sample on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.joins import sized_broadcast
from aerolake.llm.tables import stored

# Bins of the rank scale whose word sums locate the cut of each source.
RANK_BINS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words per source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, weigh ``weights`` in turn and divide
    ``share`` times all words.  No target exceeds ``most`` times its source's
    size; the excess goes to the other sources by weight.  That is the level
    ``L`` at which ``sum(min(most * size, L * weight))`` meets the total,
    found from running sums over the sources ordered by their own ceiling.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ceiling = most * F.col("source_size") / F.col("weight")
    ordered = Window.orderBy("ceiling", F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rest = ordered.rowsBetween(0, Window.unboundedFollowing)
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("ceiling", ceiling)
        .withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ceiling"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(
                most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), most * F.col("source_size"))
            ).alias("target"),
        )
    )


def _rank(share: Column, doc_id: Column, size: Column, seed: int) -> Column:
    """The Pareto rank of a document, mapped from (0, inf) to (0, 1)."""
    u = (F.pmod(F.xxhash64(F.lit(seed), doc_id, size), F.lit(2**52)) + 0.5) / float(2**52)
    odds = u * (1 - share)
    return odds / (odds + share * (1 - u))


def sample_cuts(sized: DataFrame, seed: int) -> DataFrame:
    """Where each source's sample ends.

    ``sized`` has ``source``, ``doc_id``, ``size`` and the document's ``share``
    (the fraction of one copy it is expected to get).  Returns per source
    ``last_rank``, the rank up to which documents get the extra copy, and
    ``filler``, one further document chosen to fill the words left over.
    Word sums per rank bin find the bin of the cut; only that bin's rows are
    put in order, so a source holding most of the corpus stays distributed.
    """
    ranked = sized.where((F.col("share") > 0) & (F.col("size") > 0)).withColumn(
        "rank", _rank(F.col("share"), F.col("doc_id"), F.col("size"), seed)
    ).withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    by_source = Window.partitionBy("source")
    running = by_source.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = (
        ranked.groupBy("source", "bin")
        .agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("share")).alias("expected"))
        .withColumn("until", F.sum("words").over(running))
        .withColumn("wanted", F.sum("expected").over(by_source))
    )
    cut_bin = (
        bins.where(F.col("until") > F.col("wanted"))
        .groupBy("source")
        .agg(F.min_by(F.struct("bin", (F.col("until") - F.col("words")).alias("taken"), "wanted"), "bin").alias("cut"))
        .select(F.col("source").alias("cut_source"), "cut.*")
        .withColumnRenamed("bin", "cut_bin")
    )
    joined = ranked.join(
        sized_broadcast(cut_bin), F.col("source").eqNullSafe(F.col("cut_source")), "inner"
    )
    in_order = by_source.orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        joined.where(F.col("bin") == F.col("cut_bin"))
        .withColumn("until", F.col("taken") + F.sum("size").over(in_order))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("until") <= F.col("wanted"), F.struct("rank", "until"))).alias("end"),
            F.first("taken").alias("taken"),
            F.first("cut_bin").alias("cut_bin"),
            F.first("wanted").alias("wanted"),
        )
        .select(
            F.col("source").alias("cut_source"),
            F.coalesce(F.col("end.rank"), F.col("cut_bin") / RANK_BINS).alias("last_rank"),
            (F.col("wanted") - F.coalesce(F.col("end.until"), F.col("taken"))).alias("gap"),
        )
    )
    unused = ranked.join(
        sized_broadcast(last),
        F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("rank") > F.col("last_rank")),
        "inner",
    )
    filler = unused.groupBy("source").agg(
        F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("miss"), "rank", "size", "gap")).alias("best")
    )
    helps = F.col("best.miss") < F.col("best.gap")
    return last.join(
        filler.select(F.col("source").alias("fill_source"), F.when(helps, F.col("best.rank")).alias("filler")),
        F.col("cut_source").eqNullSafe(F.col("fill_source")),
        "left",
    ).select("cut_source", "last_rank", "filler")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (the source's) and ``copies``.  A null text has size 0 and a
    null source is a source of its own.  Documents without words get their
    source's certain copies only.  Rows repeated with the same id and size
    share one draw, so they are taken or left together.  An empty table gives
    an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, share, most), "mix-targets").withColumnRenamed("source", "of_source")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sized = (
        sizes.join(sized_broadcast(targets), F.col("source").eqNullSafe(F.col("of_source")), "inner")
        .withColumn("certain", F.floor(copies))
        .withColumn("share", copies - F.floor(copies))
        .drop("of_source")
    )
    cuts = stored(sample_cuts(sized, seed), "mix-cuts")
    rank = _rank(F.col("share"), F.col("doc_id"), F.col("size"), seed)
    extra = (F.col("share") > 0) & (F.col("size") > 0) & ((rank <= F.col("last_rank")) | (rank == F.col("filler")))
    return sized.join(sized_broadcast(cuts), F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("certain") + F.coalesce(extra, F.lit(False)).cast("long")).alias("copies"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    copies = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("mix_id")).agg(F.max("copies").alias("mix_copies"))
    row = docs.select(F.struct("*").alias("mix_row"), F.col("doc_id").alias("mix_key"))
    return (
        row.join(copies.where("mix_copies > 0"), F.col("mix_key").eqNullSafe(F.col("mix_id")), "inner")
        .select("mix_row", F.explode(F.array_repeat(F.lit(0), F.col("mix_copies").cast("int"))))
        .select("mix_row.*")
    )


def source_mix(spark, tables_dir: str) -> DataFrame:
    """The mix over all documents: target and words taken for each."""
    from aerolake.llm.tables import read_table

    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.withColumn("taken", F.col("copies") * F.col("size"))
