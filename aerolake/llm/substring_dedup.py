"""Remove long word sequences that an earlier document already has.

Comparing every window of a corpus is wasteful, as most occur once.  The
positions ``{0, 1, 3}`` modulo 7 are a difference cover: any two positions get
into the cover together by some common shift below 7.  So two documents that
share 13 words share a 7-word anchor at cover positions of both.  Only
anchors are hashed and matched across the corpus; around the matched ones the
full windows are hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.shared_keys import doc_key, range_count, shared_keys
from aerolake.llm.tables import read_table, stored

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

# Distinct words whose hash a task keeps at hand.
CACHE_ENTRIES = 500_000


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word) - (1 << 63)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


# Odd factors of two independent hashes of word runs.
FACTOR, CHECK_FACTOR = -7046029254386353131, -4417276706812531889


def rolling(hashes: np.ndarray, length: int, factor: int = FACTOR) -> np.ndarray:
    """One hash for every run of ``length`` words."""
    runs = max(0, len(hashes) - length + 1)
    total = np.zeros(runs, np.int64)
    for i in range(length if runs else 0):
        total *= np.int64(factor)
        total += hashes[i : i + runs]
    return total


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a document's anchors."""
    at = np.arange(max(0, len(hashes) - ANCHOR + 1))
    at = at[np.isin(at % PERIOD, COVER)]
    return at, rolling(hashes, ANCHOR)[at]


def _mark(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``length`` from any start."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch.column(c).to_pylist() for c in columns))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per document, the hashes of its windows that an earlier document has.

    ``docs`` has ``doc`` (a number that orders documents) and ``text``.
    """
    ranges = range_count(docs)

    def anchor_keys(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        known = WordHashes()
        for doc, text in _rows(batch, "doc", "text"):
            words = text.encode().split()
            if len(words) >= WINDOW:
                yield doc, anchors(known.of(words))[1]

    def window_keys(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        known = WordHashes()
        for doc, text, shared in _rows(batch, "doc", "text", "shared"):
            hashes = known.of(text.encode().split())
            at, keys = anchors(hashes)
            at = at[np.isin(keys, np.array(shared, np.int64))]
            windows = rolling(hashes, WINDOW)
            near = _mark(np.maximum(at - (WINDOW - ANCHOR), 0), WINDOW - ANCHOR + 1, len(windows)) if len(windows) else []
            yield doc, windows[near], rolling(hashes, WINDOW, CHECK_FACTOR)[near]

    docs = docs.where(F.col("text").isNotNull())
    matched = stored(shared_keys(docs, anchor_keys, ranges, later_only=False), "shared-anchors")
    candidates = docs.join(matched.hint("shuffle_hash"), F.col("doc") == F.col("shared_doc")).select("doc", "text", "shared")
    return stored(shared_keys(candidates, window_keys, ranges, later_only=True), "repeated-windows")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Drop words covered by a 13-word window that an earlier document has too.

    Earlier means a smaller ``doc_id``; documents without one come last.
    Windows are judged on the input texts, never on what is left of them, and
    compared across documents by 128 bits of hash.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the other words joined by one space).  A null text has no
    words.  Rows that share a ``doc_id`` are one document, so they do not
    remove each other's words.
    """
    known = WordHashes()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, shared in _rows(batch, "text", "shared"):
                words = (text or "").encode().split()
                total = len(words)
                if shared:
                    hit = np.isin(rolling(known.of(words), WINDOW), np.array(shared, np.int64))
                    covered = _mark(np.nonzero(hit)[0], WINDOW, total)
                    words = [words[i] for i in np.nonzero(~covered)[0]]
                out.append((total, total - len(words), b" ".join(words).decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]
            if out:
                yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_text"])

    texts = docs.select("doc_id", doc_key(F.col("doc_id")).alias("doc"), "text")
    repeats = repeated_windows(texts.select("doc", "text"))
    joined = texts.join(repeats.hint("shuffle_hash"), F.col("doc") == F.col("shared_doc"), "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "shared").mapInArrow(
        remove, f"doc_id {id_type}, n_words long, n_removed long, kept_text string"
    )


def repeat_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, with a digest of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
