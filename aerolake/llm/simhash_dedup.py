"""Near-duplicate documents by SimHash, linked with a vantage-point tree.

Distinct fingerprints are sorted into the leaves of a vantage-point tree: a
node keeps a fingerprint, and the others lie inside or outside a radius of
Hamming distance around it.  A fingerprint within ``max_bits`` of a boundary
may have partners on both sides, so it also visits the other leaves that the
triangle inequality leaves open.  Each leaf is then searched exactly, with a
local tree of the same kind.  The leaves together find every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# Fingerprints that shape the shared tree, and those a leaf should hold.
SAMPLE_SIZE = 20_000
LEAF_SIZE = 10_000
# Below this size a local tree compares all its fingerprints directly.
DIRECT_SIZE = 1_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits over the hashes of all word shingles of ``text``."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))), "<u8")
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprints("text").alias("fingerprint"))


def distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Differing bits; counted unsigned, as numpy counts the bits of an absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.int64, int] | None:
    """A vantage point and radius that part ``points`` most evenly, if any does."""
    best = None
    for vantage in rng.choice(points, min(8, len(points)), replace=False):
        far = distance(points, vantage)
        for radius in {int(np.median(far)), int(np.median(far)) - 1}:
            inside = int((far <= radius).sum())
            # Points near the boundary are searched on both sides.
            edge = int((np.abs(far.astype(int) - radius) <= MAX_BITS).sum())
            cost = max(inside, len(points) - inside) + edge / 4
            if 0 < inside < len(points) and (best is None or cost < best[0]):
                best = (cost, vantage, radius)
    return best and best[1:]


def build_tree(sample: np.ndarray, leaf_size: float) -> list[tuple[int, int, int, int]]:
    """Nodes ``(vantage, radius, inside, outside)``; a negative child is leaf ``-child - 1``."""
    rng = np.random.default_rng(1)
    nodes: list[tuple[int, int, int, int]] = []
    leaves = 0

    def grow(points: np.ndarray) -> int:
        nonlocal leaves
        if len(points) <= leaf_size or (split := _split(points, rng)) is None:
            leaves += 1
            return -leaves
        at = len(nodes)
        nodes.append((0, 0, 0, 0))
        inside = distance(points, split[0]) <= split[1]
        nodes[at] = (int(split[0]), split[1], grow(points[inside]), grow(points[~inside]))
        return at

    grow(sample)
    return nodes


def route(points: np.ndarray, nodes: list[tuple[int, int, int, int]], max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaf, point index and whether the leaf is the point's own.

    A point visits the leaves after its own that may hold partners: of a pair
    in two leaves, the one in the earlier leaf visits the later.
    """
    found = []
    todo = [(0 if nodes else -1, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        at, index, own = todo.pop()
        if not len(index):
            continue
        if at < 0:
            found.append((np.full(len(index), -at - 1), index, own))
            continue
        vantage, radius, inside, outside = nodes[at]
        far = distance(points[index], np.int64(vantage)).astype(int)
        near = far <= radius
        go_in, go_out = far - max_bits <= radius, far + max_bits > radius
        todo.append((inside, index[go_in], (own & near)[go_in]))
        todo.append((outside, index[go_out], (own & ~near)[go_out]))
    leaf, index, own = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
    own = own.astype(bool)
    home = np.zeros(len(points), int)
    home[index[own]] = leaf[own]
    keep = own | (leaf > home[index])
    return leaf[keep], index[keep], own[keep]


class _Groups:
    """Union-find over array positions, joined pair block by pair block."""

    def __init__(self, size: int):
        self.low = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.low[a], self.low[b]
            differ = x != y
            if not differ.any():
                return
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(self.low, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(shorter := self.low[self.low], self.low):
                self.low = shorter


def link_leaf(own: np.ndarray, visitors: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(fingerprint, representative)`` among a leaf's points and to its visitors."""
    points = np.concatenate([own, visitors])
    groups = _Groups(len(points))
    rng = np.random.default_rng(1)
    todo = [(np.arange(len(own)), np.arange(len(points)))]
    while todo:
        rows, partners = todo.pop()
        if not len(rows) or not len(partners):
            continue
        split = _split(points[rows], rng) if len(rows) > DIRECT_SIZE else None
        if split is None:
            step = max(1, 2_000_000 // len(rows))
            for start in range(0, len(partners), step):
                block = partners[start : start + step]
                a, b = np.nonzero(distance(points[rows][:, None], points[block][None, :]) <= max_bits)
                groups.join(rows[a], block[b])
            continue
        near = distance(points[rows], split[0]) <= split[1]
        far = distance(points[partners], split[0]).astype(int)
        todo.append((rows[near], partners[far - max_bits <= split[1]]))
        todo.append((rows[~near], partners[far + max_bits > split[1]]))
    linked = groups.low != np.arange(len(points))
    return points[linked], points[groups.low[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` that connect distinct fingerprints at most ``max_bits`` apart.

    Two fingerprints are connected by the edges, directly or through others,
    exactly if a chain of such pairs connects them; the pairs themselves are
    not listed, as a large group has too many.
    """
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_SIZE).collect()
    points = np.array([r.fingerprint for r in sample], np.int64)
    nodes = build_tree(points, LEAF_SIZE * len(points) / max(1, total))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False)
            leaf, index, own = route(points, nodes, max_bits)
            yield pa.record_batch([pa.array(leaf, pa.int32()), pa.array(points[index]), pa.array(own)], ["leaf", "fingerprint", "own"])

    def link(group: pa.Table) -> pa.Table:
        points = group.column("fingerprint").to_numpy()
        own = group.column("own").to_numpy()
        a, b = link_leaf(points[own], points[~own], max_bits)
        return pa.table({"a": a, "b": b})

    routed = prints.select("fingerprint").mapInArrow(send, "leaf int, fingerprint long, own boolean")
    return routed.groupBy("leaf").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that a chain of fingerprints at most ``max_bits`` apart
    reaches.  Null and empty texts have fingerprint zero and are linked like
    any other.  Rows without an id link others but are never a
    ``component_id``, unless their group has no id at all.  Repeated rows give
    repeated results.
    """
    marked = stored(with_fingerprint(docs, shingle_words), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(prints, max_bits))
    grouped = stored(
        prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
        ),
        "fingerprint-groups",
    )
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "component").select(F.col("fingerprint").alias("print"), "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` from each group, unchanged.

    It is the row with the smallest id; rows without an id come last.  Among
    repeated ids the text and then the other columns decide, so repeated rows
    leave one too.
    """
    id_column = F.col("doc_id")
    row_id = F.struct(id_column.isNull().alias("no_id"), id_column.alias("id"), F.xxhash64("text").alias("content"))
    groups = near_duplicates(docs.select(row_id.alias("doc_id"), "text"), shingle_words, max_bits)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.to_json("doc_id").alias("first")).distinct()
    others = F.to_json(F.struct(*[c for c in docs.columns if c != "text"]))
    rows = docs.select(F.struct("*").alias("doc"), F.to_json(row_id).alias("first"), others.alias("others"))
    kept = rows.join(first.hint("shuffle_hash"), "first", "left_semi")
    return kept.groupBy("first").agg(F.min_by("doc", "others").alias("doc")).select("doc.*")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
