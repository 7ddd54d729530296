"""Exact SentencePiece merge encoding by backtracking, and decoding.

A merge model's encoding of a text is the one token sequence in which every
pair of neighbours is *compatible*: merging the pair's own text again gives
exactly that pair.  So the encoder needs no merge queue.  It walks the text
with the longest vocabulary match from an Aho-Corasick automaton, steps back
to the next shorter match when a token does not fit its predecessor, and
marks positions from which no valid encoding continues in a bitfield, which
keeps the walk linear.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from aerolake.llm.tables import default_model, read_table

SPACE = "▁"
# Distinct stretches of text whose encoding a Python worker keeps at hand.
CACHE_ENTRIES = 200_000
# Characters of text after which a batch of results goes back to Spark.
BATCH_CHARS = 4_000_000


class BacktrackingEncoder:
    """Encodes as the ``sentencepiece`` library does with a merge-type model.

    Expects a model with byte fallback, a dummy space in front and no text
    normalisation, and raises ``ValueError`` for any other.
    """

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(content)
        trainer, norm = model.trainer_spec, model.normalizer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or norm.precompiled_charsmap:
            raise ValueError("expected a BPE model with byte fallback and no normalisation table")
        if norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("expected a model that keeps white space and adds a dummy prefix")
        self.pieces = [p.piece for p in model.pieces]
        normal = {i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        self.ids = {self.pieces[i]: i for i in normal}
        self.scores = {self.pieces[i]: model.pieces[i].score for i in normal}
        self.bytes = {int(p.piece[3:-1], 16): i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
        # What each id stands for in a decoded text.
        self.surfaces = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("expected pieces with spaces in front only")
        self.matcher = ahocorasick.Automaton()
        # The two pieces that each longer one is merged from.
        self.halves: dict[str, tuple[str, str]] = {}
        # A piece that merging never produces cannot stand in an encoding.
        for piece in self.ids:
            if len(piece) == 1 or len(self.merge(piece, self.halves)) == 1:
                self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        # The next shorter match after each one: its longest proper prefix that is a piece too.
        self.shorter = {}
        for piece in self.matcher.keys():
            prefixes = (piece[:k] for k in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((p for p in prefixes if p in self.matcher), None)
        joined = {c for p in self.ids if len(p) > 1 for c in p}
        inside = "".join(re.escape(c) for c in sorted(joined - {SPACE}))
        self.cuts = re.compile(f"{SPACE}*[{inside}]+|{SPACE}+|[^{SPACE}{inside}]")
        self.compatible = lru_cache(maxsize=CACHE_ENTRIES)(self._compatible)
        self.parts = EncodedParts(self)

    def merge(self, text: str, halves: dict[str, tuple[str, str]] | None = None) -> list[str]:
        """The pieces of ``text`` by merging the best-scored pair again and again.

        Of equal scores the leftmost pair goes first.  The merged pairs are
        added to ``halves`` when it is given.
        """
        part = list(text)
        after = list(range(1, len(part) + 1))
        before = list(range(-1, len(part) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(part) and (score := self.scores.get(both := part[i] + part[j])) is not None:
                heapq.heappush(queue, (-score, i, j, both))

        for i in range(len(part) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, both = heapq.heappop(queue)
            if not part[i] or not part[j] or after[i] != j or part[i] + part[j] != both:
                continue
            if halves is not None:
                halves[both] = part[i], part[j]
            part[i], part[j], after[i] = both, "", after[j]
            if after[i] < len(part):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in part if p]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the text of both gives them again.

        Takes their merges back, the last one first.  Two pieces that met at the
        border must not have had a better pair than the merge that parted them.
        """
        scores, halves = self.scores, self.halves
        last, ties = -math.inf, False
        while True:
            both = scores.get(left + right)
            if both is not None and (both > last or ties and both == last):
                return False
            # Single characters were there before any merge.
            made_left = scores[left] if left in halves else math.inf
            made_right = scores[right] if right in halves else math.inf
            if made_left < made_right:
                last, ties, left = made_left, False, halves[left][1]
            elif right in halves:
                # Of equal scores the pair at the border is further left, and goes first.
                last, ties, right = made_right, True, halves[right][0]
            else:
                return True

    def backtrack(self, text: str) -> list[str]:
        """The pieces of ``text`` by longest matches and compatibility checks."""
        compatible = self.compatible
        # Mostly the longest matches fit each other, and then they are the encoding.
        found = [piece for _, piece in self.matcher.iter_long(text)]
        if all(map(compatible, found, found[1:])) and "".join(found) == text:
            return found
        # The longest match that starts at each position; later matches are longer.
        # Characters outside the vocabulary stand alone.
        size = len(text)
        longest = list(text)
        for end, piece in self.matcher.iter(text):
            longest[end - len(piece) + 1] = piece
        failed = 0
        found = []
        at = 0
        piece = longest[0]
        while True:
            after = at + len(piece)
            if not (failed and failed >> after & 1) and (not found or compatible(found[-1], piece)):
                found.append(piece)
                at = after
                if at == size:
                    return found
                piece = longest[at]
                continue
            while (piece := self.shorter.get(piece)) is None:
                # No continuation fits the token before this position: step back.
                failed |= 1 << at
                if not found:
                    raise ValueError("no valid encoding")
                piece = found.pop()
                at -= len(piece)

    def stretch_ids(self, text: str) -> list[int]:
        """Ids of a stretch of text whose neighbours cannot merge with it."""
        # Runs of spaces have equal scores, which the pair test cannot order: merge those directly.
        pieces = self.merge(text) if text.startswith(SPACE * 2) else self.backtrack(text)
        try:
            return [self.ids[p] for p in pieces]
        except KeyError:
            # Characters outside the vocabulary become bytes.
            return [i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]

    def stretches(self, text: str) -> list[str]:
        """Cut a text with its dummy prefix where no piece can reach across."""
        return self.cuts.findall((" " + text).replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for stretch in self.stretches(text) for i in self.stretch_ids(stretch)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: spaces restored, bytes joined, the dummy prefix dropped."""
        text = self.surface(ids)
        return text[1:] if text.startswith(" ") else text

    def surface(self, ids: list[int]) -> str:
        return b"".join([self.surfaces[i] for i in ids]).decode("utf-8", "replace")


class EncodedParts(dict[str, tuple[str, bytes, str]]):
    """Ids joined by commas, ids as 32-bit integers and decoded text of each stretch, worked out on first use."""

    def __init__(self, encoder: BacktrackingEncoder):
        super().__init__()
        self.encoder = encoder
        self.older: dict[str, tuple[str, bytes, str]] = {}

    def __missing__(self, stretch: str) -> tuple[str, bytes, str]:
        part = self.older.get(stretch)
        if part is None:
            ids = self.encoder.stretch_ids(stretch)
            part = (",".join(map(str, ids)), array("i", ids).tobytes(), self.encoder.surface(ids))
        if len(stretch) <= 64:
            if len(self) >= CACHE_ENTRIES // 2:
                # Stretches in use come back from the older half; the others are forgotten with it.
                self.older = dict(self)
                self.clear()
            self[stretch] = part
        return part


@lru_cache(maxsize=2)
def encoder_for(content: bytes) -> BacktrackingEncoder:
    """The encoder of a model, built once in each Python worker."""
    return BacktrackingEncoder(content)


def encode_documents(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """Encode and decode the whole text of every row.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` and, unless ``with_ids`` is false,
    ``ids`` and ``decoded``.  A null text is an empty one and has no
    ids.  Repeated rows give repeated results; other columns are ignored.
    The model file is read once, where the job is submitted, and sent along.
    """
    with open(model_file, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def results(encoder: BacktrackingEncoder, doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        counts, ids_digests, decoded_digests, all_ids, all_decoded = [], [], [], [], []
        for text in texts:
            parts = list(map(encoder.parts.__getitem__, encoder.stretches(text)))
            packed, whole = b"".join([p[1] for p in parts]), "".join([p[2] for p in parts])[1:]
            counts.append(len(packed) // 4)
            ids_digests.append(hashlib.sha256(",".join([p[0] for p in parts]).encode()).hexdigest())
            decoded_digests.append(hashlib.sha256(whole.encode()).hexdigest())
            if with_ids:
                all_ids.append(packed)
                all_decoded.append(whole)
        columns = [doc_ids, pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(decoded_digests)]
        if with_ids:
            ends = np.cumsum([0, *counts], dtype=np.int32)
            columns += [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(all_ids), np.int32)), pa.array(all_decoded)]
        return pa.record_batch(columns, ["doc_id", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(content.value)
        for batch in batches:
            doc_ids, texts, size = batch.column("doc_id"), [], 0
            for at, text in enumerate(batch.column("text"), 1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BATCH_CHARS or at == batch.num_rows:
                    yield results(encoder, doc_ids.slice(at - len(texts), len(texts)), texts)
                    texts, size = [], 0

    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids", "decoded"] * with_ids
    kinds = ["long", "string", "string"] + ["array<int>", "string"] * with_ids
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return encode_documents(read_table(spark, tables_dir, "documents"), default_model(), with_ids=False)
