"""Remove every 50-byte string that an earlier document already has.

Equal strings have equal *marks*: the smallest hash of the short strings in
them.  Texts are cut into stretches whose strings have one mark, and a first
exchange sends hashes only: which document has which stretch under which mark.
It settles stretches that an earlier document has whole, and drops marks under
which no two documents differ.  Text travels for the others alone, once for
each distinct stretch: they meet by mark, and a suffix array over them finds
the strings they share, wherever those begin.  A mark with more text than one
suffix array takes, such as that of a line in very many documents, is split:
its stretches are cut again by marks of longer strings, which differ where the
text around the line does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.joins import sized_broadcast
from aerolake.llm.shared_keys import NO_ID, doc_key, pack, range_count, unpack
from aerolake.llm.suffix_array import suffix_array
from aerolake.llm.tables import read_table, stored

LENGTH = 50
# Bytes of the short strings whose smallest hash marks a long one.
SHORT = 24
# The same for marks that are split, and split again.  In the end a mark stands for one string.
LONGER = (44, LENGTH)
# Text that one suffix array covers, and the most that the stretches of one mark may have.
ARRAY_BYTES = 1 << 20
# Text whose marks are computed at once.
CHUNK_BYTES = 1 << 16
# Text whose stretches a task compares before it sends them.
PORTION_BYTES = 1 << 23
# Distinct stretches of one mark in such a portion, above which they are spread over all ranges.
MANY = 100
# Bits of a mark that are compared while only hashes travel.
MARK_BITS = 40

# How the packed stretches of a batch are dealt: by mark, by the hash of their bytes, or settled, by document.
BY_MARK, BY_CHECK, SETTLED = range(3)

STRETCHES = "range int, mark int, stretch binary, doc long, start int"


def marks(text: bytes, short: int = SHORT) -> np.ndarray:
    """The mark of the 50-byte string at every start in ``text``."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64)
    factor = 0x9E3779B97F4A7C15
    h1 = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(factor)
    h1 ^= h1 >> np.uint64(29)
    # Polynomial hashes of 2, 4, 8 ... bytes, each from two of half the length; then of ``short`` bytes.
    hashes = [h1]
    for i in range(short.bit_length() - 1):
        half = hashes[-1]
        hashes.append(half[: -(1 << i)] + half[1 << i :] * np.uint64(pow(factor, 1 << i, 1 << 64)))
    n, at = len(text) - short + 1, 0
    low = np.zeros(n, np.uint64)
    for i in reversed(range(len(hashes))):
        if short >> i & 1:
            low += hashes[i][at : at + n] * np.uint64(pow(factor, at, 1 << 64))
            at += 1 << i
    low ^= low >> np.uint64(32)
    low *= np.uint64(factor)
    low ^= low >> np.uint64(29)
    width, span = 1, LENGTH - short + 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    # Smallest hashes are small numbers; the factor spreads them over all key ranges.
    return (np.minimum(low[: len(low) - (span - width)], low[span - width :]) * np.uint64(factor)).view(np.int64)


def _portions(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Neighbouring texts that have about ``most`` bytes together, as ``(first, end)``."""
    borders = [0, *(np.nonzero(np.diff(np.cumsum(sizes) // most))[0] + 1).tolist(), len(sizes)]
    return zip(borders, borders[1:])


def runs(texts: list[bytes], short: int) -> Iterator[tuple[bytes, np.ndarray, ...]]:
    """Cut ``texts``, each of at least 50 bytes, into stretches whose strings have one mark.

    Yields several texts at a time: their joined bytes, and for each stretch its
    mark, the text it is from, where it starts there, where it starts in the
    joined bytes, and how many strings it has.
    """
    sizes = np.array([len(t) for t in texts])
    most = LENGTH - short + 1
    for a, b in _portions(sizes, CHUNK_BYTES):
        text, ends = b"".join(texts[a:b]), np.cumsum(sizes[a:b])
        mark = marks(text, short)
        new = np.ones(len(mark), bool)
        new[1:] = mark[1:] != mark[:-1]
        # Strings that would reach into the next text are set apart, and left out.
        new[ends[:-1]] = new[ends[:-1] - LENGTH + 1] = True
        first = np.nonzero(new)[0]
        count = np.diff(first, append=len(mark))
        # Text that repeats itself keeps its mark for long; such stretches are cut at equal distances.
        times = -(-count // most)
        part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        first = np.repeat(first, times) + part * most
        count = np.minimum(np.repeat(count, times) - part * most, most)
        owner = np.searchsorted(ends, first, side="right")
        inside = first <= ends[owner] - LENGTH
        first, count, owner = first[inside], count[inside], owner[inside]
        yield text, mark[first], owner + a, first - (ends - sizes[a:b])[owner], first, count


def cut(texts: list[bytes], short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The stretches of ``texts``: their marks, the text each is from, where it starts there, and its bytes."""
    found, stretches = [], []
    for text, mark, owner, start, first, count in runs(texts, short):
        found.append((mark, owner, start))
        stretches += [text[i:j] for i, j in zip(first.tolist(), (first + count + LENGTH - 1).tolist())]
    return *(np.concatenate(column) for column in zip(*found)), stretches


def content_hashes(text: bytes, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each stretch of ``text``, taken eight at a time."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    last = first + count + LENGTH - 9
    found = count.astype(np.uint64)
    for i in range(0, int(count.max(initial=0)) + LENGTH - 1, 8):
        # A shorter stretch takes its last bytes again.
        found = (found ^ words[np.minimum(first + i, last)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found.view(np.int64)


def covered_starts(stretches: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For stretches ``(bytes, doc)``: the strings that a smaller ``doc`` among them has.

    Returned as runs: the number of the stretch, the first start in it, and how many follow each other.
    """
    text = b"".join(s for s, _ in stretches)
    sizes = np.array([len(s) for s, _ in stretches])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.array([d for _, d in stretches]), sizes)
    change = np.zeros(len(text) + 1, np.int8)
    change[ends - sizes] = 1
    change[ends - LENGTH + 1] = -1
    order = np.array(suffix_array(text))
    order = order[np.cumsum(change[:-1])[order] > 0]
    # Neighbours in the array are compared eight bytes at a time.
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    same = np.ones(len(order), bool)
    same[0] = False
    for i in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        word = words[order + i]
        same[1:] &= word[1:] == word[:-1]
    first = np.nonzero(~same)[0]
    least = np.minimum.reduceat(owner[order], first)
    found = np.zeros(len(text) + 2, np.int8)
    found[order + 1] = owner[order] > np.repeat(least, np.diff([*first, len(order)]))
    edges = np.diff(found)
    begin, end = np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0]
    at = np.searchsorted(ends, begin, side="right")
    return at, begin - (ends - sizes)[at], end - begin


def _settle(stretches: pa.Array, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal stretches alike; which ones are covered whole, as a smaller document has them."""
    codes = stretches.dictionary_encode().indices.to_numpy()
    least = np.full(len(codes), NO_ID)
    np.minimum.at(least, codes, docs)
    return codes, docs > least[codes]


def _lengths(stretches: pa.Array) -> np.ndarray:
    return pc.binary_length(stretches).to_numpy(zero_copy_only=False).astype(np.int64)


def _search(stretches: pa.Array, mark: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Strings covered in stretches of which no document has another's, as ``(docs, starts, counts)``."""
    codes = stretches.dictionary_encode().indices.to_numpy()
    # One entry of each distinct stretch, by mark; marks with a single one have nothing to share.
    one = np.unique(codes, return_index=True)[1]
    one = one[np.argsort(mark[one], kind="stable")]
    _, group, count = np.unique(mark[one], return_inverse=True, return_counts=True)
    one = one[count[group] > 1]
    ends = np.append(np.nonzero(np.diff(mark[one]))[0] + 1, len(one))
    sizes = np.cumsum(_lengths(stretches.take(pa.array(one))))
    covered = [(np.zeros(0, np.int64),) * 3]
    by_code = np.argsort(codes, kind="stable")
    first, uses = np.searchsorted(codes[by_code], np.arange(len(codes) + 1)), np.bincount(codes, minlength=len(codes))
    a = 0
    while a < len(one):
        # Whole marks, until there is enough for a suffix array.
        full = np.searchsorted(sizes, (sizes[a - 1] if a else 0) + ARRAY_BYTES)
        b = int(ends[min(np.searchsorted(ends, full, side="right"), len(ends) - 1)])
        part = one[a:b]
        at, begin, length = covered_starts(list(zip(stretches.take(pa.array(part)).to_pylist(), docs[part].tolist())))
        # A document may have the stretch in several places.
        code = codes[part[at]]
        times = uses[code]
        run = np.repeat(np.arange(len(at)), times)
        entry = by_code[first[code][run] + np.arange(len(run)) - (np.cumsum(times) - times)[run]]
        covered.append((docs[entry], starts[entry] + begin[run], length[run]))
        a = b
    return tuple(np.concatenate(column) for column in zip(*covered))


def _compare(mark: np.ndarray, check: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches a smaller document has whole; which others have a mark under which documents differ."""
    # Part of the second hash is enough to bring equal stretches together.  Should others come between
    # them, they count as different, and their text decides.
    order = np.argsort(mark << (63 - MARK_BITS) | check & (1 << 63 - MARK_BITS) - 1)
    mark, check, docs = mark[order], check[order], docs[order]
    new_mark = np.ones(len(order), bool)
    new_mark[1:] = mark[1:] != mark[:-1]
    new = new_mark.copy()
    new[1:] |= check[1:] != check[:-1]
    least = np.minimum.reduceat(docs, np.nonzero(new)[0])
    later = docs > least[np.cumsum(new) - 1]
    begin = np.nonzero(new_mark[new])[0]
    differ = np.minimum.reduceat(least, begin) < np.maximum.reduceat(least, begin)
    covered, open_ = np.zeros((2, len(order)), bool)
    covered[order], open_[order] = later, ~later & differ[np.cumsum(new_mark) - 1]
    return covered, open_


def _popular(mark: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Stretches of marks with very many, except one of the first and one of the last document of each mark.

    ``mark`` is in ascending order.
    """
    begin = np.nonzero(np.diff(mark, prepend=-1))[0]
    size = np.diff(begin, append=len(mark))
    spread = np.zeros(len(mark), bool)
    for a, n in zip(begin[size > MANY].tolist(), size[size > MANY].tolist()):
        own = docs[a : a + n]
        first, last = own.argmin(), own.argmax()
        if own[first] < own[last]:
            spread[a : a + n] = True
            spread[[a + first, a + last]] = False
    return spread


def compared_stretches(docs: DataFrame, ranges: int) -> DataFrame:
    """Compare the stretches of all documents by hash.

    Returns ``doc`` with two arrays of ``(start, count)``: ``covered``, strings that a
    smaller document has too, and ``open``, stretches whose text must be
    searched, since other documents have different ones with the same mark.
    """

    def packed(texts: list[bytes], owners: np.ndarray) -> pa.RecordBatch:
        found = []
        for text, mark, owner, start, first, count in runs(texts, SHORT):
            found.append((mark, content_hashes(text, first, count), owners[owner], start, count))
        mark, check, doc, start, count = (np.concatenate(column) for column in zip(*found))
        mark = (mark.view(np.uint64) >> np.uint64(64 - MARK_BITS)).astype(np.int64)
        covered, _ = _compare(mark, check, doc)
        rows = []

        def deal(kind: int, target: np.ndarray, *columns: np.ndarray) -> None:
            borders = np.searchsorted(target, np.arange(ranges + 1))
            for i, (a, b) in enumerate(zip(borders.tolist(), borders[1:].tolist())):
                if b > a:
                    blobs = [pack(column[a:b]) for column in columns]
                    rows.append((i, kind, *blobs, *[None] * (5 - len(blobs))))

        # What is settled goes by document, and stretches that follow each other as one.
        at = np.nonzero(covered)[0]
        at = at[np.lexsort((start[at], doc[at], doc[at] % ranges))]
        d, s, e = doc[at], start[at], start[at] + count[at]
        new = np.ones(len(at), bool)
        new[1:] = (d[1:] != d[:-1]) | (s[1:] != e[:-1])
        last = np.append(new[1:], True)[: len(at)]
        deal(SETTLED, d[new] % ranges, d[new], s[new], e[last] - s[new])
        at = np.nonzero(~covered)[0]
        at = at[np.argsort(mark[at])]
        spread = _popular(mark[at], doc[at])
        by_mark, by_check = at[~spread], at[spread]
        by_check = by_check[np.argsort(check[by_check] % ranges)]
        for kind, part, target in (
            (BY_MARK, by_mark, mark[by_mark] * ranges >> MARK_BITS),
            (BY_CHECK, by_check, check[by_check] % ranges),
        ):
            deal(kind, target, doc[part], start[part], count[part], mark[part], check[part])
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                owners, texts = batch.column("doc").to_numpy(), batch.column("text").cast(pa.binary())
                for a, b in _portions(_lengths(texts), PORTION_BYTES):
                    yield packed(texts.slice(a, b - a).to_pylist(), owners[a:b])

    def meet(group: pa.Table) -> pa.Table:
        kind = group["kind"].to_numpy()
        settled, rest = group.filter(pa.array(kind == SETTLED)), group.filter(pa.array(kind != SETTLED))
        doc, start, count = (np.concatenate([unpack(part[c]) for part in (settled, rest)]) for c in names[2:5])
        covered, open_ = np.ones(len(doc), bool), np.zeros(len(doc), bool)
        if rest.num_rows:
            mark, check = unpack(rest["marks"]), unpack(rest["checks"])
            known = np.repeat(rest["kind"].to_numpy() == BY_CHECK, pc.binary_length(rest["docs"]).to_numpy() // 8)
            later, differ = _compare(mark, check, doc[-len(mark) :])
            covered[-len(mark) :], open_[-len(mark) :] = later, differ | known & ~later
        at = np.nonzero(covered | open_)[0]
        at = at[np.argsort(doc[at], kind="stable")]
        columns = (doc[at], start[at].astype(np.int32), count[at].astype(np.int32), open_[at])
        return pa.table([pa.array(c) for c in columns], ["doc", "start", "count", "open"])

    names = ["range", "kind", "docs", "starts", "counts", "marks", "checks"]
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    sent = docs.mapInArrow(send, "range int, kind int, " + ", ".join(f"{n} binary" for n in names[2:]))
    hits = sent.groupBy("range").applyInArrow(meet, "doc long, start int, count int, open boolean")
    place = F.struct("start", "count")
    return hits.groupBy("doc").agg(
        F.collect_list(F.when(~F.col("open"), place)).alias("covered"), F.collect_list(F.when(F.col("open"), place)).alias("open")
    )


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Where documents repeat 50-byte strings of earlier ones.

    ``docs`` has ``doc`` (a number that orders documents) and ``text``.  Returns
    ``covered_doc`` and ``covered``, an array of ``(start, count)``: strings begin at
    ``count`` consecutive bytes from ``start``.
    """
    ranges = range_count(docs)
    docs = docs.where(F.octet_length("text") >= LENGTH)

    def rows(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, short: int) -> pa.RecordBatch:
        mark, owner, start, found = cut(texts, short)
        doc, start, stretch = docs[owner], starts[owner] + start, pa.array(found, pa.binary())
        _, covered = _settle(stretch, doc)
        target = np.where(covered, doc, mark) % ranges
        # Settled ones pass through: no stretch, and the count in place of the mark.
        # Half of a mark is enough from here on: marks that agree in it only share a suffix array.
        mark = np.where(covered, _lengths(stretch) - LENGTH + 1, mark >> 32)
        stretch = pc.if_else(pa.array(covered), pa.scalar(None, pa.binary()), stretch)
        # In the order of the text, where each stretch overlaps the next, they compress well.
        columns = (target.astype(np.int32), mark.astype(np.int32), stretch, doc, start.astype(np.int32))
        return pa.record_batch([pa.array(c) for c in columns], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, starts, found = [], [], []
            for doc, text, places in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("open")):
                text = text.as_py()
                start, count = (places.values.field(c).to_numpy() for c in ("start", "count"))
                # Rows that share a document may have shorter texts.
                inside = start + count + LENGTH - 1 <= len(text)
                start, count = start[inside], count[inside]
                found += [text[i:j] for i, j in zip(start.tolist(), (start + count + LENGTH - 1).tolist())]
                starts.append(start)
                docs.append(np.full(len(start), doc))
            if found:
                yield rows(found, np.concatenate(docs), np.concatenate(starts), SHORT)

    def split(short: int):
        def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    doc, start = (batch.column(c).to_numpy() for c in ("doc", "start"))
                    yield rows(batch.column("stretch").to_pylist(), doc, start, short)

        return again

    def meet(group: pa.Table) -> pa.Table:
        settled = pc.is_null(group["stretch"])
        passed, rest = group.filter(settled), group.filter(pc.invert(settled))
        found = [tuple(passed[c].to_numpy() for c in ("doc", "start", "mark"))]
        if rest.num_rows:
            stretch = pa.concat_arrays(rest["stretch"].chunks)
            mark, doc, start = (rest[c].to_numpy() for c in ("mark", "doc", "start"))
            _, covered = _settle(stretch, doc)
            found.append((doc[covered], start[covered], _lengths(stretch)[covered] - LENGTH + 1))
            left = ~covered
            found.append(_search(stretch.filter(pa.array(left)), mark[left], doc[left], start[left]))
        kinds = (np.int64, np.int32, np.int32)
        return pa.table([np.concatenate(c).astype(t) for c, t in zip(zip(*found), kinds)], ["doc", "start", "count"])

    names = [f.split()[0] for f in STRETCHES.split(", ")]
    compared = stored(compared_stretches(docs, ranges), "compared-stretches")
    open_ = compared.where(F.size("open") > 0).select(F.col("doc").alias("open_doc"), "open")
    candidates = docs.join(open_.hint("shuffle_hash"), F.col("doc") == F.col("open_doc")).select("doc", "text", "open")
    sent = stored(candidates.mapInArrow(send, STRETCHES), "shared-stretches")
    dealt = None
    for short in LONGER:
        sizes = sent.where("stretch is not null").groupBy(F.col("mark").alias("large")).agg(F.sum(F.length("stretch")).alias("size"))
        large = stored(sizes.where(F.col("size") > ARRAY_BYTES).select("large"), "large-marks")
        if large.isEmpty():
            break
        is_large = F.col("stretch").isNotNull() & (F.col("mark") == F.col("large"))
        kept = sent.join(sized_broadcast(large), is_large, "left_anti")
        dealt = kept if dealt is None else dealt.unionByName(kept)
        sent = stored(sent.join(sized_broadcast(large), is_large, "left_semi").mapInArrow(split(short), STRETCHES), "split-stretches")
    dealt = sent if dealt is None else dealt.unionByName(sent)
    hits = dealt.groupBy("range").applyInArrow(meet, "doc long, start int, count int")
    found = hits.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("covered"))
    both = compared.where(F.size("covered") > 0).select("doc", "covered").unionByName(found)
    repeats = both.groupBy(F.col("doc").alias("covered_doc")).agg(F.flatten(F.collect_list("covered")).alias("covered"))
    return stored(repeats, "repeated-strings")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove bytes covered by a 50-byte string that an earlier document has too.

    Earlier means a smaller ``doc_id``; documents without one come last.
    Strings are judged on the input texts.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the other bytes,
    which may cut through a character.  A null text is empty.  Rows that share a
    ``doc_id`` are one document: they do not remove each other's bytes, and what
    is removed from one is removed at the same places of the others.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, covered in zip(batch.column("text").cast(pa.binary()), batch.column("covered").to_pylist()):
                text = text.as_py() or b""
                removed = spans = 0
                if covered:
                    change = np.zeros(len(text) + 1, np.int64)
                    at = np.array([(c["start"], c["start"] + c["count"] + LENGTH - 1) for c in covered])
                    np.add.at(change, np.minimum(at[:, 0], len(text)), 1)
                    np.add.at(change, np.minimum(at[:, 1], len(text)), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed, spans = int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((len(text), removed, spans, kept if covered else text))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch(
                    [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    texts = docs.select("doc_id", doc_key(F.col("doc_id")).alias("doc"), "text")
    repeats = repeated_strings(texts.select("doc", "text"))
    joined = texts.join(repeats.hint("shuffle_hash"), F.col("doc") == F.col("covered_doc"), "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "covered").mapInArrow(
        remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeat_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document, with a digest of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
