"""Packing, ranked search and hard negatives against plain versions over small rows."""

from __future__ import annotations

import bisect
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm import hard_negatives as hn
from aerolake.llm import lexical_search, packing
from tests.llm.builders import corpus, texts


def best_fit(lengths, size):
    """Number of sequences when every piece by itself goes into the fullest one with room."""
    rooms, used = [], 0
    for n in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, n)
        if at == len(rooms):
            used, room = used + 1, size
        else:
            room = rooms.pop(at)
        bisect.insort(rooms, room - n)
    return used


def test_plan_equals_best_fit_of_single_pieces():
    rng = random.Random(5)
    for size in (1, 7, 16, 64, 1024) * 10:
        counts = {rng.randint(1, size): rng.randint(1, 60) for _ in range(rng.randint(0, 25))}
        held, ranks = defaultdict(list), defaultdict(list)
        for length, first, end, each, sequence, offset in packing.plan_places(counts, size):
            for rank in range(first, end):
                after, at = divmod(rank - first, each)
                held[sequence + after].append((offset + at * length, length))
                ranks[length].append(rank)
        assert {n: list(range(c)) for n, c in counts.items()} == ranks
        for pieces in held.values():
            ends = [0]
            for offset, length in sorted(pieces):
                assert offset == ends[-1]
                ends.append(offset + length)
            assert ends[-1] <= size
        assert sorted(held) == list(range(best_fit([n for n, c in counts.items() for _ in range(c)], size)))


def test_packed_documents(spark, scratch):
    rows = texts() + [(1, "a repeated id"), (None, "no id"), (None, "no id"), (500, "<|endoftext|> as text")]
    corpus(spark, rows).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    size = 128
    packed = packing.pack_documents(docs, packing.default_tokenizer(), size)
    tokenizer = Tokenizer.from_file(packing.default_tokenizer().replace(".tiktoken", ".json"))
    wanted = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            wanted[doc_id, piece, a, b - a, np.array(ids[a:b], "<u4").tobytes()] += 1
    got = packed.collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in got) == wanted
    held = defaultdict(dict)
    for r in got:
        assert r.offset not in held[r.sequence_id]
        held[r.sequence_id][r.offset] = bytes(r.ids)
    assert len(held) == best_fit([r.length for r in got], size)
    for r in packing.sequences(packed).collect():
        parts = held[r.sequence_id]
        assert bytes(r.ids) == b"".join(parts[o] for o in sorted(parts))
        assert len(r.ids) == 4 * r.n_tokens <= 4 * size
        assert list(sorted(parts)) == [sum(len(parts[p]) for p in parts if p < o) // 4 for o in sorted(parts)]

    # The report cuts at its own length; the checksums are those of the whole pieces.
    report = packing.packing_report(spark, scratch).where("piece = 0 and length < 1024").collect()
    whole = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]) for i, t in rows]
    firsts = [(i, ids[: len(ids) % packing.SEQUENCE_TOKENS]) for i, ids in whole]
    assert Counter((r.doc_id, r.ids_crc32) for r in report) == Counter(
        (i, zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in firsts if ids
    )


def test_nothing_to_pack(spark):
    assert packing.pack_documents(corpus(spark, []), packing.default_tokenizer()).count() == 0


def ranked(docs, items, k):
    """The same ranking by plain counting."""
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = [(i, Counter(words(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in dict.fromkeys(items):
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(words(text)) & set(c)
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        top = sorted(scores)[:k]
        out += [(item, i, None if none else doc, -score) for i, (score, none, doc) in enumerate(top, 1)]
    return Counter(out)


def test_ranked_documents(spark, monkeypatch):
    docs = texts() + [(1, texts()[0][1]), (None, texts()[3][1]), (600, "Ä é 1a_B2 ÄÄ"), (601, "x" * 50 + " é")]
    items = [(i, " ".join((t or "").split()[:30])) for i, t in docs[::9]]
    items += [(900, "ä É é ÄÄ 1A b2 b2"), (901, None), (902, ""), (903, "nowhere-found"), (None, docs[5][1]), items[0]]
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, score string")
    for k, per_pass in ((5, 500), (50, 3)):
        monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", per_pass)
        got = lexical_search.ranked_documents(corpus(spark, docs).repartition(3), table, k)
        assert Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in got.collect()) == ranked(docs, items, k)
    assert lexical_search.ranked_documents(corpus(spark, []), table).count() == 0
    assert lexical_search.ranked_documents(corpus(spark, docs), table.limit(0)).count() == 0


def test_ball_tree_leaves_documents_out():
    rng = np.random.default_rng(1)
    topics = rng.integers(0, 8, 1000)
    cells = np.zeros((1000, 80), np.int64)
    for row, topic in zip(cells, topics):
        row[topic * 10 + rng.choice(10, 6, replace=False)] = rng.integers(1, 1000, 6)
    rows, columns = np.nonzero(cells)
    sparse = lexical_search.Cells(np.bincount(rows), columns, cells[rows, columns])
    tree = lexical_search.BallTree(sparse, np.arange(1000), np.ones(80))
    query = np.zeros((1, 80), np.int64)
    query[0, 30:40] = 1
    best = []
    visited = tree.search(query[0], tree.bounds(query)[:, 0], best, 10)
    scores = cells[:, 30:40].sum(axis=1)
    assert sorted((-s, -i) for s, i in best) == sorted((-int(s), i) for i, s in enumerate(scores))[:10]
    assert visited < sum(c is None for c in tree.children) / 2


def mined(rows, positives, negatives):
    """Hard negatives by comparing every anchor with every row."""
    good = [
        (i, label, np.floor(np.array(v, float) * 256).astype(np.int64))
        for i, label, v in rows
        if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = Counter()
    for a, label, anchor in good:
        if a % 10:
            continue
        scored = sorted((-int(v @ anchor), i, other) for i, other, v in good if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out.update((a, positive, r, i, -p, -s) for r, (s, i) in enumerate(fits, 1))
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hn, "SHARD_ROWS", 60)
    monkeypatch.setattr(hn, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 12))
    rows = []
    for i in range(600):
        v = centres[i % 6] + rng.standard_normal(12) * 0.7
        rows.append((i, int(rng.integers(0, 3)) if i % 3 else 0, (v / np.linalg.norm(v)).tolist()))
    same = rows[7][2]
    rows += [(1000 + i, i % 3, same) for i in range(200)]  # copies of one vector
    rows += [(2000, 1, None), (2010, None, same), (2020, 1, [0.0] * 12), (2030, 2, [float("nan")] * 12), (2040, 1, [])]
    rows += [(2050, 1, [None] * 12), (2060, 1, [float("inf")] * 12), (None, 1, same), rows[10], rows[21]]
    table = spark.createDataFrame(
        [(*r, 1.0, "x") for r in rows], "vec_id long, label int, embedding array<double>, score double, query string"
    )
    got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    assert Counter(tuple(r) for r in got) == mined(rows, 3, 4)
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hn.hard_negatives(table, F.lit(False)).count() == 0


def test_split_tree_leaves_rows_out(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((5000, 4))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(int)
    tree = hn.SplitTree(np.arange(5000), np.zeros(5000, int), vectors, float((vectors**2).sum(axis=1).max()))
    compared = []
    compare = tree._compare
    monkeypatch.setattr(tree, "_compare", lambda rows, *rest: (compared.append(len(rows)), compare(rows, *rest)))
    anchor = vectors[17]
    products = vectors @ anchor
    half = int(anchor @ anchor) // 2
    for low, high, most in ((-hn.ANY, hn.ANY, 500), (half // 2, half, 4000)):
        compared.clear()
        one = hn.Queries(anchor[None], *(np.array([x]) for x in (17, 0, low, high)))
        best = tree.search(one, True, 10)
        fits = sorted((-int(p), i) for i, p in enumerate(products) if low <= p <= high and i != 17)
        assert list(zip((-best.product).tolist(), best.id.tolist())) == fits[:10]
        assert sum(compared) < most
