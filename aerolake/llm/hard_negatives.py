"""Mine hard negatives: rows of another label that are near an anchor, but not too near.

An anchor's positives are the rows of its label with the largest inner
products.  For each of them, its hard negatives are the best rows of other
labels whose product lies within a window below the positive's.  Vectors are
whole numbers, so products are exact.

One more component makes all rows equally long.  A product is then a distance
from the anchor, and a window of products a ring around it.  Rows are searched
through trees of split points: each row belongs to its nearest split point,
and each split point knows how near and how far every group's rows lie from
it.  A group whose rows cannot meet the ring is left out.  The top of the tree
is shared by all tasks and deals the rows into shards; each shard grows the
rest of the tree by itself and reads the queries one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import stored

POSITIVES = 5
NEGATIVES = 10
# A negative's product as a percentage of the positive's.
LEAST_PERCENT = 30
MOST_PERCENT = 90

# Embedding components are multiplied by this and rounded down.
SCALE = 256

# Split points at the top of the tree; all tasks hold them.
TOP_SPLITS = 16
SPLITS = 8
LEAF_ROWS = 64
SHARD_ROWS = 16_384
# Queries that go down a tree together.
QUERIES_AT_ONCE = 1024

ANY = 2**62
# Distances are widened by this share before groups are left out: more than rounding can take away.
SLACK = 1e-9


def _distances(rows: np.ndarray, lifts: np.ndarray, points: np.ndarray, point_lifts: np.ndarray) -> np.ndarray:
    """Distances between rows and split points, all with their extra component, shaped (row, point)."""
    squares = [((rows - p) ** 2).sum(axis=1) + (lifts - lift) ** 2 for p, lift in zip(points, point_lifts)]
    return np.sqrt(np.stack(squares, axis=1))


class _Aim:
    """Query vectors stretched to the length of the rows, where a product means a distance."""

    def __init__(self, queries: np.ndarray, level: float):
        """``level`` is the square of the rows' length, extra component included."""
        squares = (queries**2).sum(axis=1)
        self.stretch = np.sqrt(np.divide(level, squares, out=np.ones(len(queries)), where=squares > 0))
        self.points = queries * self.stretch[:, None]
        self.squares = np.where(squares > 0, 2 * level, level)

    def distance(self, products) -> np.ndarray:
        """How far from each query the rows with this product lie."""
        return np.sqrt(np.maximum(self.squares - 2 * self.stretch * products, 0))


def _ring(away: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How near and how far each group's rows can lie from a query.

    ``away`` is a query's distance from each split point, or a row of them for each query; ``near`` and
    ``far`` hold the distances of each group's rows (column) from it (row).
    A group outside the ring between two distances cannot hold a row inside it.
    """
    away = away[..., None]
    closest = np.maximum(near - away, away - far).max(axis=-2)
    farthest = (away + far).min(axis=-2)
    slack = SLACK * (1 + farthest)
    return closest - slack, farthest + slack


class SplitTree:
    """The rows of a shard below split points, down to leaves that are compared whole."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, level: float):
        self.ids, self.labels, self.vectors, self.level = ids, labels, vectors, level
        self.reals = vectors.astype(float)
        self.lifts = np.sqrt(np.maximum(level - (self.reals**2).sum(axis=1), 0))
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        splits = rows[:: -(-len(rows) // SPLITS)]
        away = _distances(self.reals[rows], self.lifts[rows], self.reals[splits], self.lifts[splits])
        group = away.argmin(axis=1)
        kept = np.unique(group)
        if len(kept) == 1:
            return rows  # copies of one vector
        near = np.array([away[group == g].min(axis=0) for g in kept]).T
        far = np.array([away[group == g].max(axis=0) for g in kept]).T
        return splits, kept, near, far, [self._grow(rows[group == g]) for g in kept]

    def search(self, queries: Queries, same: bool, k: int) -> Found:
        """The ``k`` best rows for each query with a product from its ``low`` to its ``high``.

        Rows have the anchor's label or another one, as ``same`` says, and another id.
        """
        aim = _Aim(queries.anchors.astype(float), self.level)
        found = Found(queries.low.copy(), k)

        def visit(node, waiting: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                self._compare(node, queries, waiting, same, found)
                return
            splits, own_splits, near, far, groups = node
            away = _distances(aim.points[waiting], np.zeros(len(waiting)), self.reals[splits], self.lifts[splits])
            closest, farthest = _ring(away, near, far)
            inner = aim.distance(queries.high)[waiting]
            # The groups near most of the queries come first and narrow the rings for the others.
            for g in np.argsort(away[:, own_splits].sum(axis=0)):
                keep = (farthest[:, g] >= inner) & (closest[:, g] <= aim.distance(found.low)[waiting])
                if keep.any():
                    visit(groups[g], waiting[keep])

        visit(self.root, np.arange(len(queries.low)))
        return found

    def _compare(self, rows: np.ndarray, queries: Queries, waiting: np.ndarray, same: bool, found: Found) -> None:
        anchors = queries.anchors[waiting]
        if self.level < 2**53:  # no partial sum is larger, so floating-point products are exact
            products = (anchors.astype(float) @ self.reals[rows].T).astype(np.int64)
        else:
            products = anchors @ self.vectors[rows].T
        fits = (products >= found.low[waiting][:, None]) & (products <= queries.high[waiting][:, None])
        fits &= (self.labels[rows] == queries.labels[waiting][:, None]) == same
        fits &= self.ids[rows] != queries.ids[waiting][:, None]
        q, r = np.nonzero(fits)
        if len(q):
            found.add(waiting[q], products[q, r], self.ids[rows[r]])


@dataclass(frozen=True)
class Queries:
    """Anchors with the products wanted of them."""

    anchors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Found:
    """The ``k`` best rows of each query so far: its number, the product and the row's id."""

    def __init__(self, low: np.ndarray, k: int):
        self.low, self.k = low, k
        self.query, self.product, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, product: np.ndarray, ids: np.ndarray) -> None:
        """Take in more rows; ``low`` rises to the worst of ``k`` rows, whose equals are still wanted."""
        changed = np.isin(self.query, query)
        query, product, ids = (
            np.concatenate([old[changed], new])
            for old, new in ((self.query, query), (self.product, product), (self.id, ids))
        )
        order = np.lexsort((ids, -product, query))
        query, product, ids = query[order], product[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.low[query[last]] = np.maximum(self.low[query[last]], product[last])
        best = rank < self.k
        self.query, self.product, self.id = (
            np.concatenate([old[~changed], new[best]])
            for old, new in ((self.query, query), (self.product, product), (self.id, ids))
        )


class _Top:
    """The split points that all tasks share, with the distances of each group's rows."""

    def __init__(self, points: DataFrame):
        # A bounded sample of the rows, the same on every run.
        sample = points.select("vector").orderBy(F.xxhash64("id", "vector"), "id").limit(TOP_SPLITS).collect()
        squares = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
        self.level = float(points.agg(F.max(squares)).first()[0] or 0)
        self.splits = np.array([r["vector"] for r in sample], float).reshape(len(sample), -1)
        self.lifts = np.sqrt(np.maximum(self.level - (self.splits**2).sum(axis=1), 0))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        lifts = np.sqrt(np.maximum(self.level - (vectors**2).sum(axis=1), 0))
        return _distances(vectors, lifts, self.splits, self.lifts)


def _matrix(column: pa.Array, kind=np.int64) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(kind, copy=False)


class ShardedRows:
    """Rows dealt into shards by their nearest split point, hot groups over several shards."""

    def __init__(self, rows: DataFrame):
        """``rows`` has ``id``, ``label`` (long) and ``vector`` (array<long>), none of them null."""
        self.top = top = _Top(rows)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = top.distances(_matrix(batch.column("vector"), float))
                columns = [*batch.columns, pa.array(away.argmin(axis=1), pa.int32()), pa.array(list(away))]
                yield pa.record_batch(columns, ["id", "label", "vector", "part", "away"])

        measured = "id long, label long, vector array<long>, part int, away array<double>"
        self.rows = stored(rows.mapInArrow(measure, measured), "measured-vectors")
        ranges = [f(F.col("away")[i]).alias(f"{n}{i}") for i in range(len(top.splits)) for n, f in (("near", F.min), ("far", F.max))]
        parts = self.rows.groupBy("part").agg(F.count(F.lit(1)).alias("number"), *ranges).orderBy("part").collect()
        self.parts = [r["part"] for r in parts]  # one row for each split point at most
        self.shards = [-(-r["number"] // SHARD_ROWS) for r in parts]
        self.near = np.array([[r[f"near{i}"] for r in parts] for i in range(len(top.splits))])
        self.far = np.array([[r[f"far{i}"] for r in parts] for i in range(len(top.splits))])

    def _visits(self, queries: DataFrame, first_only: bool) -> DataFrame:
        """Each query once for every shard that can hold rows it wants, or only for the likeliest."""
        top, near, far, shards, parts = self.top, self.near, self.far, self.shards, self.parts

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                aim = _Aim(_matrix(batch.column("vector"), float), top.level)
                away = _distances(aim.points, np.zeros(batch.num_rows), top.splits, top.lifts)
                inner, outer = (aim.distance(batch.column(c).to_numpy()) for c in ("high", "low"))
                visits = []
                for i in range(batch.num_rows):
                    closest, farthest = _ring(away[i], near, far)
                    keep = np.flatnonzero((closest <= outer[i]) & (farthest >= inner[i]))
                    if first_only:
                        keep = keep[np.argsort(away[i][[parts[g] for g in keep]], kind="stable")][:1]
                        visits.append([parts[g] << 32 for g in keep])
                    else:
                        visits.append([(parts[g] << 32) + s for g in keep for s in range(shards[g])])
                columns = [*batch.columns, pa.array(visits, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, [*batch.schema.names, "visits"])

        schema = ", ".join(f"{n} {t}" for n, t in queries.dtypes)
        routed = queries.mapInArrow(route, f"{schema}, visits array<long>")
        return routed.withColumn("shard", F.explode("visits")).drop("visits")

    def _search(self, queries: DataFrame, same: bool, k: int, first_only: bool) -> DataFrame:
        level = self.top.level
        shards = F.element_at(F.create_map(*[F.lit(x) for pair in zip(self.parts, self.shards) for x in pair]), F.col("part"))
        shard = F.col("part").cast("long") * (1 << 32) + F.pmod(F.xxhash64("id", "label"), shards)
        nothing = F.lit(None).cast("long")
        rows = self.rows.select(
            shard.alias("shard"), nothing.alias("query"), "id", "label", "vector", nothing.alias("low"), nothing.alias("high")
        )
        visits = self._visits(queries, first_only).select("shard", "query", "id", "label", "vector", "low", "high")
        # In every shard the rows come first (their query is null), then the queries.
        together = rows.unionByName(visits).repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("query"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting: list[pa.RecordBatch] = []
            current, tree = None, None
            for batch in batches:
                shard = batch.column("shard").to_numpy()
                is_row = batch.column("query").is_null().to_numpy(zero_copy_only=False)
                # Stretches of one shard and one kind.
                cuts = np.flatnonzero((np.diff(shard) != 0) | np.diff(is_row)) + 1
                for start, stop in zip([0, *cuts], [*cuts, len(shard)]):
                    part = batch.slice(start, stop - start)
                    if shard[start] != current:
                        current, tree, waiting = shard[start], None, []
                    if is_row[start]:
                        waiting.append(part)
                        continue
                    if tree is None and waiting:
                        table = pa.Table.from_batches(waiting).combine_chunks()
                        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
                        tree = SplitTree(ids, labels, _matrix(table["vector"].combine_chunks()), level)
                        waiting = []
                    if tree is None:
                        continue
                    ids, labels, low, high = (part.column(c).to_numpy() for c in ("id", "label", "low", "high"))
                    for at in range(0, part.num_rows, QUERIES_AT_ONCE):
                        now = slice(at, at + QUERIES_AT_ONCE)
                        queries = Queries(_matrix(part.column("vector"))[now], ids[now], labels[now], low[now], high[now])
                        best = tree.search(queries, same, k)
                        columns = [part.column("query").to_numpy()[now][best.query], best.id, best.product]
                        yield pa.record_batch([pa.array(c) for c in columns], ["query", "found", "score"])

        hits = together.mapInArrow(run, "query long, found long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def best(self, queries: DataFrame, same: bool, k: int) -> DataFrame:
        """The ``k`` best rows for each query: ``query``, ``found``, ``score`` and ``rank``.

        ``queries`` has ``query`` (a unique number), ``id``, ``label`` and
        ``vector`` of the anchor, and the least and greatest product wanted as
        ``low`` and ``high``.  Rows with the anchor's id are never found.

        A first look at one shard raises ``low`` to the worst of ``k`` rows
        found there, so that the other shards are mostly left out or send little.
        """
        first = self._search(queries, same, k, first_only=True)
        floor = first.where(F.col("rank") == k).select("query", F.col("score").alias("floor"))
        raised = stored(
            queries.join(floor, "query", "left").withColumn("low", F.greatest("low", "floor")).drop("floor"), "raised-queries"
        )
        return self._search(raised, same, k, first_only=False)


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    """Embedding components as whole numbers: multiplied by ``scale`` and rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column) -> Column:
    """True for vectors with components that are all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``, all embeddings of one
    length; ``is_anchor`` is a condition on them.  The positives are the
    ``positives`` best other rows of the anchor's label.  The negatives are the
    ``negatives`` best rows of other labels whose product with the anchor is
    from ``least_percent`` to ``most_percent`` of the positive's; a positive
    with a negative product has none.  Equal products are ordered by id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or a label take no part, nor do vectors that are null,
    empty or hold null or non-finite components.  An anchor that stands in
    several rows is mined once for each; other repeated rows count one by one.
    Other columns are ignored.  No rows or no anchors give no negatives.
    Products must fit into 64 bits.
    """
    spark = rows.sparkSession
    taken = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    whole = stored(
        taken.select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("label").cast("long").alias("label"),
            whole_vector(F.col("embedding")).alias("vector"),
            is_anchor.alias("is_anchor"),
        ),
        "whole-vectors",
    )
    none = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if whole.isEmpty():
        return spark.createDataFrame([], none)
    shards = ShardedRows(whole.select("id", "label", "vector"))

    anchors = stored(
        whole.where("is_anchor").select(
            F.monotonically_increasing_id().alias("query"), "id", "label", "vector", F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")
        ),
        "anchors",
    )
    nearest = shards.best(anchors, same=True, k=positives)
    pairs = stored(
        nearest.where(F.col("score") >= 0)
        .join(anchors.select("query", "id", "label", "vector"), "query")
        .select(
            F.monotonically_increasing_id().alias("query"),
            "id",
            "label",
            "vector",
            F.expr(f"(score * {least_percent} + 99) div 100").alias("low"),
            F.expr(f"score * {most_percent} div 100").alias("high"),
            F.col("found").alias("positive_id"),
            F.col("score").alias("positive_score"),
        ),
        "anchor-positive-pairs",
    )
    found = shards.best(pairs.drop("positive_id", "positive_score"), same=False, k=negatives)
    return found.join(pairs.select("query", "id", "positive_id", "positive_score"), "query").select(
        F.col("id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("found").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
