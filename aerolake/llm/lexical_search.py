"""Rank all documents for each query text by weighted terms, exactly.

A document is a sparse vector of whole numbers, one for each term that some
query uses: the term's weight in the collection times its damped share in the
document.  A query's score is the sum of the components of its terms.

Each task arranges its documents in trees of balls.  A node knows the centre
of its documents and the largest distance from it, which bounds the score that
any of them can reach.  A query descends into the most promising node first
and stops where no node can beat the documents it has; at the leaves it adds
up whole numbers.  What a query has found in one tree narrows its search in
the next.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import read_table, stored

# Letters, digits and everything outside ASCII, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

RESULTS = 50

# Queries that one pass over the documents answers; more of them take further passes.
QUERIES_PER_PASS = 500
# A tree holds fewer documents when the queries have many terms, to bound the memory of its centres.
TREE_CELLS = 1_000_000
TREE_DOCUMENTS = 4096
LEAF_DOCUMENTS = 32

# Stands for a missing document id, behind all others.
NO_ID = 2**63 - 1


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; only A-Z are lower-cased."""
    return TERM.findall((text or "").encode().lower())


class Cells:
    """Sparse rows of whole numbers: the columns and values of all rows, one row after another."""

    def __init__(self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.lengths, self.columns, self.values = lengths, columns, values
        self.starts = np.cumsum(lengths) - lengths

    def take(self, rows: np.ndarray) -> Cells:
        lengths = self.lengths[rows]
        shift = self.starts[rows] - (np.cumsum(lengths) - lengths)
        at = np.repeat(shift, lengths) + np.arange(lengths.sum())
        return Cells(lengths, self.columns[at], self.values[at])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The product of every row with one weight a column; no row may be empty."""
        return np.add.reduceat(self.values * weights[self.columns], self.starts)


class BallTree:
    """Documents halved until few are left together, each node with its centre and radius.

    Distances are measured with every column divided by its ``scale``; a
    query's length counts the columns it uses times their scale, so their
    product bounds the score whatever the scale is.
    """

    def __init__(self, cells: Cells, ids: np.ndarray, scale: np.ndarray):
        self.scale = scale
        scaled = Cells(cells.lengths, cells.columns, cells.values / scale[cells.columns])
        squares = np.add.reduceat(scaled.values**2, scaled.starts)
        order = np.arange(len(ids))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []

        def away(mine: Cells, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
            """Distances from a point, too large by more than rounding can take away."""
            both = squares[rows] + point @ point
            return np.sqrt(np.maximum(both - 2 * mine.times(point), 0) + 1e-12 * both)

        def dense(row: int) -> np.ndarray:
            one = scaled.take(np.array([row]))
            return np.bincount(one.columns, one.values, len(scale))

        def grow(start: int, stop: int) -> int:
            node = len(self.spans)
            rows = order[start:stop]
            mine = scaled.take(rows)
            centre = np.bincount(mine.columns, mine.values, len(scale)) / len(rows)
            distances = away(mine, rows, centre)
            self.spans.append((start, stop))
            self.children.append(None)
            self.centres.append(centre)
            self.radii.append(distances.max())
            if stop - start > LEAF_DOCUMENTS:
                # Halve along the line between two documents far apart.
                one = dense(rows[distances.argmax()])
                other = dense(rows[away(mine, rows, one).argmax()])
                order[start:stop] = rows[np.argsort(mine.times(other - one), kind="stable")]
                half = (start + stop) // 2
                self.children[node] = (grow(start, half), grow(half, stop))
            return node

        grow(0, len(ids))
        self.ids = ids[order]
        ordered = cells.take(order)
        self.leaves = {
            node: ordered.take(np.arange(*span)) for node, span in enumerate(self.spans) if not self.children[node]
        }

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that a document below each node can score, by node and query (0/1 rows).

        Only columns that both a node and a query use take part.  Widened by
        more than rounding can take away.
        """
        centres = np.array(self.centres)
        length = np.sqrt((centres != 0) @ (queries * self.scale**2).T)
        return (centres @ (queries * self.scale).T + np.array(self.radii)[:, None] * length) * (1 + 1e-9) + 1

    def search(self, query: np.ndarray, bounds: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
        """Bring ``best``, a heap of (score, minus id), up to date for a 0/1 query; returns the leaves visited."""
        leaves = 0
        ahead = [(-bounds[0], 0)]
        while ahead:
            bound, node = heapq.heappop(ahead)
            if len(best) == k and -bound < best[0][0]:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(ahead, (-bounds[child], child))
                continue
            leaves += 1
            start = self.spans[node][0]
            scores = self.leaves[node].times(query)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                found = (int(scores[i]), -int(self.ids[start + i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)
        return leaves


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Terms of every document: ``n`` in all, and how often it uses those of ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, used, times = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                counts = Counter(map(known.value.get, found))
                counts.pop(None, None)
                n.append(len(found))
                used.append(list(counts))
                times.append(list(counts.values()))
            yield pa.record_batch(
                [
                    batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID),
                    pa.array(n, pa.int64()),
                    pa.array(used, pa.list_(pa.int32())),
                    pa.array(times, pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "terms", "times"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>")


def _search_pass(docs: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query: ``query``, ``doc_id``, ``score``."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for q in queries for t in q))}
    counted = stored(term_counts(docs, vocabulary), "term-counts")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"]
    # At most one row for each term of the queries.
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in holding:
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))

    wanted = np.zeros((len(queries), len(vocabulary)), np.int8)
    for row, query in zip(wanted, queries):
        row[[vocabulary[t] for t in query]] = 1
    sent = spark.sparkContext.broadcast((weights, wanted))
    tree_documents = max(LEAF_DOCUMENTS, min(TREE_DOCUMENTS, TREE_CELLS * LEAF_DOCUMENTS // max(len(vocabulary), 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = sent.value
        wanted = wanted.astype(np.int64)
        scale = np.sqrt(np.maximum(weights, 1))
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for batch in batches:
            for at in range(0, batch.num_rows, tree_documents):
                part = batch.slice(at, tree_documents)
                lengths = part.column("terms").value_lengths().to_numpy()
                terms, times = (part.column(c).flatten().to_numpy() for c in ("terms", "times"))
                damping = 50 + (50 * part.column("n").to_numpy() * n_docs) // n_terms
                shares = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(damping, lengths))
                tree = BallTree(Cells(lengths, terms, weights[terms] * shares), part.column("doc_id").to_numpy(), scale)
                bounds = tree.bounds(wanted)
                for q, query in enumerate(wanted):
                    tree.search(query, bounds[:, q], best[q], k)
        found = [(q, -doc, score) for q, heap in enumerate(best) for score, doc in heap]
        yield pa.record_batch(
            [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)], ["query", "doc_id", "score"]
        )

    return counted.where(F.size("terms") > 0).mapInArrow(run, "query long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents for every query text: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Scores are whole numbers; equal scores are ranked by ascending
    document id, a missing id last.  Documents that score 0 are left out, so
    a null or empty text is in no result and an item without terms has none.
    Repeated documents take a rank each; an item that repeats in id and text
    counts once.  Other columns are ignored.  No documents or no items give
    no rows.

    Queries are answered :data:`QUERIES_PER_PASS` or so at a time, each time in one
    pass over the documents.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    passes = -(-items.count() // QUERIES_PER_PASS)
    pass_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1)))
    keys = f"query long, item_id {items.schema['item_id'].dataType.simpleString()}"
    ranked = spark.createDataFrame([], f"{keys}, doc_id long, score long")
    for number in range(passes):
        batch = items.where(pass_of == number).collect()  # the queries of one pass
        texts = [list(dict.fromkeys(terms(r["text"]))) for r in batch]
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(batch)], keys)
        found = _search_pass(docs, texts, k).join(F.broadcast(ids), "query")
        ranked = ranked.unionByName(found.withColumn("query", F.col("query") + F.lit(number << 32)))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents nearest in wording to each benchmark item."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
