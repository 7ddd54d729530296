"""Pack tokenized documents into training sequences of one length.

A document longer than a sequence is cut into pieces; every other one stays
whole.  Which piece goes where depends only on lengths, so the placement is
planned on how many pieces there are of each length: the longest first, each
into the fullest sequence that still has room.  Equal pieces fall into equal
places, so a plan for any number of documents has a few thousand lines.  Each
piece then takes the planned place of its rank among the pieces of its length.

Ranks need no sort: a task numbers the pieces of each length while it writes
them, and the tasks' counts add up to where each task's numbers begin.
"""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import read_table, stored

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# How byte-level vocabularies of this kind split a text into words: contractions, letters, digits, other signs, blanks.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The token behind the ranked ones, where a text names it.
END_OF_TEXT = "<|endoftext|>"

# Rows of output that are put together at once.
ROWS_AT_ONCE = 1000

PLACES = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def plan_places(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[n]`` pieces of each length ``n`` into sequences of ``size`` tokens by best fit.

    A line of the plan holds for the pieces of one length from ``first_rank``
    up to ``end_rank``: every ``per_sequence`` of them go next to each other
    into a sequence, from ``first_sequence`` on, starting at ``first_offset``.
    """
    plan = []
    used = 0
    # Room left -> runs of sequences with that room, as first sequence and number.
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        fullest_first = sorted(room for room in runs if room >= length)
        open_runs = [(room, *run) for room in fullest_first for run in runs.pop(room)]
        # Behind them stand as many empty sequences as it takes.
        for room, first, number in [*open_runs, (size, used, end)]:
            fit = room // length
            # Sequences that take as many pieces as fit, then one for a smaller rest.
            for each in (fit, (end - rank) % fit):
                filled = min(number, (end - rank) // each) if each else 0
                if filled:
                    plan.append((length, rank, rank + filled * each, each, first, size - room))
                    runs[room - each * length].append((first, filled))
                    rank += filled * each
                    first, number = first + filled, number - filled
                    used = max(used, first)
            if number and room < size:
                runs[room].append((first, number))
    return plan


@lru_cache(maxsize=2)
def tokenizer_for(content: bytes) -> tiktoken.Encoding:
    """The tokenizer of a file of ranked tokens, built once in each Python worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``size``.

    ``task`` and ``nth`` number the pieces of each length within a task.
    """
    with open(tokenizer_file, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(content.value)
        task = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            owners: list[int] = []
            rows: list[tuple] = []
            for i, text in enumerate(batch.column("text")):
                ids = tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4").tobytes()
                ids += end_id.to_bytes(4, "little")
                n = len(ids) // 4
                # Whole sequences at the end; the rest comes first.
                cuts = range(n % size or size, n, size)
                for piece, (start, stop) in enumerate(zip([0, *cuts], [*cuts, n])):
                    owners.append(i)
                    rows.append((piece, start, stop - start, ids[4 * start : 4 * stop], task, seen[stop - start]))
                    seen[stop - start] += 1
                if len(rows) >= ROWS_AT_ONCE or i == batch.num_rows - 1:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                    yield pa.record_batch([batch.column("doc_id").take(pa.array(owners)), *columns], names)
                    owners, rows = [], []

    names = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary, task int, nth long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Give every piece of every document a place in a sequence of at most ``size`` tokens.

    ``end_id`` follows each document.  Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``;
    the pieces of a sequence lie next to each other from offset 0.

    A null or empty text is one piece that holds only ``end_id``.  Repeated
    rows are packed once each, rows without an id like any other, and other
    columns are ignored.  No documents give no pieces.
    """
    spark = docs.sparkSession
    pieces = stored(tokenized_pieces(docs, tokenizer_file, size, end_id), "token-pieces")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("number"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each task and length; stored, so that its size decides how it is joined.
    begins = stored(
        counts.select("length", "task", "number", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("begin")),
        "piece-ranks",
    )
    lengths = begins.groupBy("length").agg(F.sum("number").alias("number")).collect()  # one row a length
    places = spark.createDataFrame(plan_places({r["length"]: r["number"] for r in lengths}, size), PLACES)

    rank = F.col("begin") + F.col("nth")
    within = rank - F.col("first_rank")
    ranked = pieces.join(begins.select("length", "task", "begin"), ["length", "task"])
    placed = ranked.join(
        F.broadcast(places.withColumnRenamed("length", "of")),
        (F.col("length") == F.col("of")) & (rank >= F.col("first_rank")) & (rank < F.col("end_rank")),
    )
    sequence = F.col("first_sequence") + F.floor(within / F.col("per_sequence"))
    offset = F.col("first_offset") + within % F.col("per_sequence") * F.col("length")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids", sequence.alias("sequence_id"), offset.alias("offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, ready for training: ``sequence_id``, ``n_tokens`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one piece a token
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids in their place."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
