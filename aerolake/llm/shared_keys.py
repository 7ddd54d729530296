"""Find which hash keys several documents share, without exploding them to rows.

Tasks pack the keys of a whole batch of documents into a few binary columns,
one row per key range, so tens of keys travel in the space of one row.  A key
that several documents of a batch hold is settled there and sent on only
once: even a passage in every document costs a range no more than one entry
per batch.  What is settled travels by document, not by key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text bytes whose keys one range should receive.
RANGE_BYTES = 4 << 20

# Stands for a missing document id; such documents come after all others.
NO_ID = 2**63 - 1


def doc_key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(NO_ID))


def pack(values: np.ndarray) -> bytes:
    """Little numbers have many zero bytes; stored plane by plane they compress away."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(blobs: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(b, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel() for b in blobs.to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _settle(keys: np.ndarray, docs: np.ndarray, checks: np.ndarray | None, later_only: bool) -> tuple[np.ndarray, ...]:
    """The order by key and document; in that order, which entries are hits and the first entry of each key.

    Keys are equal only if their ``checks`` are, where there are any.
    """
    order = np.lexsort((docs, keys) if checks is None else (docs, checks, keys))
    docs = docs[order]
    new = np.ones(len(keys), bool)
    for part in (keys,) if checks is None else (keys, checks):
        part = part[order]
        new[1:] &= part[1:] == part[:-1]
    new[1:] = ~new[1:]
    first = np.nonzero(new)[0]
    group = np.cumsum(new) - 1
    hits = docs > docs[first][group]
    if not later_only and len(first):
        hits = np.logical_or.reduceat(hits, first)[group]
    return order, hits, first


def distinct(keys: np.ndarray, checks: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    if checks is None:
        return (np.unique(keys),)
    keys, at = np.unique(keys, return_index=True)
    return keys, checks[at]


def range_count(docs: DataFrame) -> int:
    """Key ranges for the text of ``docs``, from one pass over its lengths."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(8, size // RANGE_BYTES)


def shared_keys(
    docs: DataFrame, batch_keys: Callable[[pa.RecordBatch], Iterator[tuple]], ranges: int, later_only: bool
) -> DataFrame:
    """Per document, the keys it shares with others.

    ``batch_keys`` yields ``(doc, keys)`` for each row of a batch of ``docs``, or
    ``(doc, keys, checks)`` with a second hash of what each key stands for: then
    documents share a key only if both hashes agree, 128 bits in all.
    Returns ``shared_doc`` and ``shared``, an array of keys: those that another
    document has too, or with ``later_only`` those that a document with a
    smaller number has.
    """
    edges = np.array([(i << 64) // ranges - (1 << 63) for i in range(1, ranges)], np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc, *distinct(*keys)) for doc, *keys in batch_keys(batch) if len(keys[0])]
            if not found:
                continue
            owners, *parts = zip(*found)
            docs = np.repeat(np.array(owners, np.int64), [len(k) for k in parts[0]])
            keys, *checks = (np.concatenate(p) for p in parts)
            order, hits, first = _settle(keys, docs, *(checks or [None]), later_only)
            settled, rest = order[hits], order[first]
            # A document's entries stand together, so that its number compresses away.
            settled = settled[np.lexsort((docs[settled], docs[settled] % ranges))]
            rows = []
            for at, cuts, more in (
                (settled, np.searchsorted(docs[settled] % ranges, np.arange(1, ranges)), []),
                (rest, np.searchsorted(keys[rest], edges), checks),
            ):
                for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(at)])):
                    if b > a:
                        packed = [pack(column[at[a:b]]) for column in (keys, docs, *more)]
                        rows.append((i, at is settled, *packed, *[None] * (3 - len(packed))))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["range", "settled", "keys", "docs", "checks"])

    def meet(group: pa.Table) -> pa.Table:
        settled = group.filter(group["settled"])
        rest = group.filter(pa.compute.invert(group["settled"]))
        keys, docs = unpack(rest["keys"]), unpack(rest["docs"])
        checks = None if rest["checks"].null_count else unpack(rest["checks"])
        order, hits, _ = _settle(keys, docs, checks, later_only)
        found = order[hits]
        return pa.table(
            {
                "doc": np.concatenate([docs[found], unpack(settled["docs"])]),
                "key": np.concatenate([keys[found], unpack(settled["keys"])]),
            }
        )

    types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
    packed = docs.mapInArrow(send, "range int, settled boolean, keys binary, docs binary, checks binary")
    hits = packed.groupBy("range").applyInArrow(meet, "doc long, key long")
    return hits.groupBy(F.col("doc").alias("shared_doc")).agg(F.collect_list("key").alias("shared"))
