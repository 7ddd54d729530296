"""Deduplication operators against plain loops over small corpora."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aerolake.llm import byte_dedup, line_dedup, simhash_dedup, substring_dedup
from aerolake.llm.components import connected_components
from aerolake.llm.shared_keys import shared_keys
from aerolake.llm.suffix_array import suffix_array
from tests.llm.builders import corpus, texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(items, length, docs):
    """Per document, which items lie in a run of ``length`` that a smaller document has."""
    seen, out = set(), {}
    for doc in sorted(docs):
        own = items(docs[doc])
        runs = [tuple(own[i : i + length]) for i in range(len(own) - length + 1)]
        gone = [False] * len(own)
        for i, run in enumerate(runs):
            if run in seen:
                gone[i : i + length] = [True] * length
        seen.update(runs)
        out[doc] = (own, gone)
    return out


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(500):
        text = bytes(rng.choice(b"abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(30)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_bytes_are_removed(spark):
    docs = {i: t for i, t in texts() if i != 406}
    wanted = covered(lambda t: (t or "").encode(), 50, docs)
    rows = byte_dedup.remove_repeats(corpus(spark, list(docs.items()))).collect()
    assert len(rows) == len(docs)
    for r in rows:
        own, gone = wanted[r.doc_id]
        assert bytes(r.kept) == bytes(b for b, g in zip(own, gone) if not g)
        assert (r.n_bytes, r.n_removed) == (len(own), sum(gone))
        assert r.n_spans == sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_a_line_in_many_documents_is_sorted_in_parts(spark, monkeypatch):
    limit, whole = 4000, byte_dedup.covered_starts

    def bounded(stretches):
        assert sum(len(s) for s, _ in stretches) <= 2 * limit
        return whole(stretches)

    monkeypatch.setattr(byte_dedup, "ARRAY_BYTES", limit)
    monkeypatch.setattr(byte_dedup, "covered_starts", bounded)
    rng = random.Random(8)
    line = "This line stands in every document, between neighbours that differ."
    docs = {i: f"{rng.randbytes(40).hex()} {line} {rng.randbytes(40).hex()}" for i in range(300)}
    wanted = covered(str.encode, 50, docs)
    for r in byte_dedup.remove_repeats(corpus(spark, list(docs.items()))).collect():
        own, gone = wanted[r.doc_id]
        assert bytes(r.kept) == bytes(b for b, g in zip(own, gone) if not g)


def test_text_of_copies_is_not_sent(spark, monkeypatch):
    sent, whole = [], byte_dedup.stored

    def recorded(df, name):
        table = whole(df, name)
        if name == "shared-stretches":
            sent.append(table.agg(F.sum(F.length("stretch"))).first()[0])
        return table

    monkeypatch.setattr(byte_dedup, "stored", recorded)
    text = random.Random(5).randbytes(500).hex()
    docs = corpus(spark, [(i, text) for i in range(40)]).repartition(8)
    assert {r.doc_id: r.n_removed for r in byte_dedup.remove_repeats(docs).collect()} == {i: 1000 if i else 0 for i in range(40)}
    assert sent == [None]


def test_stretches_of_popular_marks_are_spread(spark, monkeypatch):
    monkeypatch.setattr(byte_dedup, "MANY", 3)
    rng = random.Random(9)
    line = "This line stands in every document, between neighbours that differ."
    docs = {i: f"{rng.randbytes(40).hex()} {line} {rng.choice(['one end', 'another end', 'a third end'])}" for i in range(60)}
    wanted = covered(str.encode, 50, docs)
    for r in byte_dedup.remove_repeats(corpus(spark, list(docs.items()))).collect():
        own, gone = wanted[r.doc_id]
        assert bytes(r.kept) == bytes(b for b, g in zip(own, gone) if not g)


def test_stretches_of_longer_marks_hold_every_string_once():
    rng = random.Random(3)
    texts = [f"{rng.randbytes(20).hex()} a line in all of them {rng.randbytes(20).hex()}".encode() for _ in range(200)]
    _, owner, start, stretches = byte_dedup.cut(texts, 44)
    found = [(o, s + i) for o, s, x in zip(owner.tolist(), start.tolist(), stretches) for i in range(len(x) - 49)]
    assert sorted(found) == [(o, i) for o, t in enumerate(texts) for i in range(len(t) - 49)]
    assert all(texts[o][s : s + len(x)] == x for o, s, x in zip(owner, start, stretches))
    assert len(stretches) < len(found) / 2


def test_repeated_word_windows_are_removed(spark):
    docs = dict(texts())
    wanted = covered(split, 13, docs)
    rows = substring_dedup.remove_repeats(corpus(spark)).collect()
    assert len(rows) == len(docs)
    for r in rows:
        own, gone = wanted[r.doc_id]
        assert (r.n_words, r.n_removed) == (len(own), sum(gone))
        assert r.kept_text == " ".join(w for w, g in zip(own, gone) if not g)


def test_keys_are_shared_only_if_both_hashes_agree(spark):
    # Documents 1 to 40 have key 5; the second hash of 30 to 40 differs.  Every document has a key of its own too.
    docs = spark.range(1, 41).select(F.col("id").alias("doc"), F.lit("text").alias("text")).repartition(5)

    def keys(batch):
        for doc in batch.column("doc").to_pylist():
            yield doc, np.array([5, -doc]), np.array([doc >= 30, 0], np.int64)

    for later_only, wanted in ((True, {*range(2, 30), *range(31, 41)}), (False, {*range(1, 41)})):
        rows = shared_keys(docs, keys, 8, later_only).collect()
        assert {r.shared_doc: set(r.shared) for r in rows} == {doc: {5} for doc in wanted}


def test_shared_lines_stay_in_the_last_document(spark):
    docs = dict(texts())

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)

    def lost(doc, line):
        return len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != doc

    dropped = 0
    for r in line_dedup.dedup_lines(corpus(spark)).collect():
        lines = (docs[r.doc.doc_id] or "").split("\n")
        kept = [line for line in lines if not lost(r.doc.doc_id, line)]
        assert (r.n_lines, r.n_dropped, r.kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        dropped += r.n_dropped
    assert dropped > 5


def fingerprint(text):
    words = split((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints):
    """The smallest key reachable over values at most two bits apart."""
    low = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if low[b] < low[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    low[a], changed = low[b], True
    return low


def test_near_duplicates_are_grouped(spark):
    prints = {i: fingerprint(t) for i, t in texts()}
    low = grouped(prints)
    rows = simhash_dedup.near_duplicates(corpus(spark)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (prints[i], low[i]) for i in prints}
    kept = simhash_dedup.one_per_group(corpus(spark))
    assert kept.columns == corpus(spark).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low.values()))


def test_repeated_rows_leave_one(spark):
    text, other = "one text of several words that stays as it is", "quite another text about boats and the weather at sea"
    rows = [(None, text), (7, text), (7, text), (9, text), (None, other), (None, other), (3, None), (3, "")]
    kept = simhash_dedup.one_per_group(corpus(spark, rows).withColumn("more", F.create_map(F.lit("k"), "doc_id"))).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, other), (3, ""), (7, text)]


def test_tree_finds_links_across_leaves():
    rng = np.random.default_rng(0)
    centres = rng.integers(-(2**62), 2**62, 20)
    points = centres[rng.integers(0, 20, 800)]
    for _ in range(3):
        points = points ^ (np.int64(1) << rng.integers(0, 63, 800))
    points = np.unique(points)
    nodes = simhash_dedup.build_tree(points, 60)
    leaf, index, own = simhash_dedup.route(points, nodes, 2)
    assert len(set(leaf)) > 5 and sorted(index[own]) == list(range(len(points)))
    low = simhash_dedup._Groups(len(points))
    for at in set(leaf):
        a, b = simhash_dedup.link_leaf(points[index[(leaf == at) & own]], points[index[(leaf == at) & ~own]], 2)
        low.join(np.searchsorted(points, a), np.searchsorted(points, b))
    unsigned = {i: int(p) % 2**64 for i, p in enumerate(points)}
    assert dict(enumerate(low.low.tolist())) == grouped(unsigned)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


@pytest.mark.parametrize(
    "operator", [byte_dedup.remove_repeats, substring_dedup.remove_repeats, line_dedup.dedup_lines, simhash_dedup.near_duplicates]
)
def test_empty_table_and_missing_ids(spark, operator):
    assert operator(corpus(spark, [])).count() == 0
    rows = [(None, "one line that is long enough to count"), (None, None), (1, "one line that is long enough to count")]
    assert operator(corpus(spark, rows + rows)).count() == 6
