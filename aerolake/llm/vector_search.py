"""Nearest neighbours with a forest of sorted hash strings.

A tree draws random directions and describes a vector by the sides it lies
on, a long string of bits.  Sorted, the strings that share a prefix stand
together.  A query finds its longest matching prefix in every tree and then
shortens the prefix in all trees at once until enough vectors share it; those
are compared exactly.

The rows are dealt into shards of bounded size, each with a forest of its
own, and every block of queries visits every shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import read_table

TREES = 10
BITS = 32
SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384

# Candidates to gather over all trees, as a share of the shard, counting repeats.  Close neighbours are found
# with far fewer; this is what weakly clustered vectors need for nine in ten of the true neighbours.
BREADTH = 1.25
# Shards up to this size are compared whole.
DIRECT_ROWS = 1_000


class Forest:
    """Sorted bit strings of the rows of ``vectors``, one array per tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        squares = (vectors**2).sum(axis=1)
        # One more component makes all rows equally long, so that the largest product has the smallest angle.
        level = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))[:, None]
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((vectors.shape[1] + 1, TREES * BITS))
        strings = self.strings(np.hstack([vectors, level]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Bit strings as numbers, shaped (tree, vector)."""
        sides = (vectors @ self.directions[: vectors.shape[1]] > 0).reshape(len(vectors), TREES, BITS)
        return (sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def ranges(self, queries: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the slice of the sorted array to look at.

        All trees of a query use the same prefix length: the longest with
        ``wanted`` candidates in total.
        """
        strings = self.strings(queries)
        start = np.zeros(strings.shape, np.int64)
        stop = np.full(strings.shape, self.sorted.shape[1])
        open_ = np.ones(len(queries), bool)
        for length in range(1, BITS + 1):
            low = strings >> (BITS - length) << (BITS - length)
            a = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, low)])
            b = np.stack([np.searchsorted(s, x + (1 << (BITS - length))) for s, x in zip(self.sorted, low)])
            open_ &= (b - a).sum(axis=0) >= wanted
            if not open_.any():
                break
            start[:, open_], stop[:, open_] = a[:, open_], b[:, open_]
        return start, stop


def search_shard(vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) with at least the ``k`` nearest rows that the forest finds for each query."""
    forest = Forest(vectors)
    start, stop = forest.ranges(queries, BREADTH * len(vectors) if len(vectors) > DIRECT_ROWS else np.inf)
    best = np.full((len(queries), k), -np.inf)
    rows = np.full((len(queries), k), -1)
    for tree in range(TREES):
        # Queries with the same prefix look at the same slice.
        slices, group = np.unique(np.stack([start[tree], stop[tree]], axis=1), axis=0, return_inverse=True)
        for g, (a, b) in enumerate(slices):
            members = np.nonzero(group == g)[0]
            candidates = forest.order[tree, a:b]
            for part in np.array_split(members, len(members) * len(candidates) // 4_000_000 + 1):
                score = queries[part] @ vectors[candidates].T
                top = np.argpartition(-score, min(k, score.shape[1]) - 1, axis=1)[:, :k]
                row = np.hstack([rows[part], candidates[top]])
                value = np.hstack([best[part], np.take_along_axis(score, top, axis=1)])
                # A row met again in another tree counts once.
                order = np.lexsort((-value, row))
                row, value = np.take_along_axis(row, order, 1), np.take_along_axis(value, order, 1)
                value[:, 1:][row[:, 1:] == row[:, :-1]] = -np.inf
                keep = np.argsort(-value, axis=1, kind="stable")[:, :k]
                best[part], rows[part] = np.take_along_axis(value, keep, 1), np.take_along_axis(row, keep, 1)
        if len(vectors) <= DIRECT_ROWS:
            break
    found = np.isfinite(best)
    return np.nonzero(found)[0], rows[found]


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``.  A query's own id is no
    candidate.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    product in double precision; of equal scores the smaller id comes first.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, and vectors of different length are not compared.  Rows that repeat
    an id count as one, by their best score.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", vector.alias("v"))
    asked = queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", vector.alias("v"))
    shards = rows.count() // SHARD_ROWS + 1
    blocks = asked.count() // BLOCK_QUERIES + 1

    def deal(df: DataFrame, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other_name)
        return df.select("vec_id", "v", F.size("v").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(own_name), every)

    def search(group: pa.Table, visitors: pa.Table) -> pa.Table:
        ids, asked_ids = group["vec_id"].to_numpy(), visitors["vec_id"].to_numpy()
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(ids) and len(asked_ids):
            vectors, asked = (t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (group, visitors))
            # Equal vectors are searched as one and listed by id afterwards.
            order = np.argsort(ids, kind="stable")
            distinct, member = np.unique(vectors[order], axis=0, return_inverse=True)
            by_vector = np.argsort(member, kind="stable")
            first = np.searchsorted(member[by_vector], np.arange(len(distinct) + 1))
            query, row = search_shard(distinct, asked, k + 1)
            count = np.minimum(first[row + 1] - first[row], k + 1)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            vec = ids[order][by_vector[np.repeat(first[row], count) + place]]
            score = np.repeat((asked[query] * distinct[row]).sum(axis=1), count)
            query = asked_ids[np.repeat(query, count)]
            other = vec != query
            found = [query[other], vec[other], score[other]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    key = ["length", "shard", "block"]
    dealt = deal(rows, shards, blocks, "shard", "block").groupBy(*key)
    found = dealt.cogroup(deal(asked, blocks, shards, "block", "shard").groupBy(*key)).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    in_order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(in_order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth id, searched in all embeddings."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0), 20)
