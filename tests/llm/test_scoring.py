"""Licence scan, quality rules, toxicity, encoding, mixing and vector search on small inputs."""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from aerolake.llm import license_scan, mixing, quality_rules, sentencepiece_bpe, toxicity, vector_search
from aerolake.llm.license_templates import NAMES, NOTICES
from aerolake.llm.tables import default_model
from tests.llm.builders import corpus, texts


def test_license_names_and_notices(spark):
    notice = dict(NOTICES)["bsd"].split()
    changed = " ".join(notice[:9] + ["surely"] + notice[9:-1])
    docs = [
        (1, "The GNU General Public License; the gnu general  PUBLIC-license and CC BY."),
        (2, f"Once more: {changed}"),
        (3, "general public license, apache licenses, mit"),
        (4, None),
    ]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(corpus(spark, docs)).collect()}
    assert tuple(rows[1])[1:7] == (13, 3, 1, 11, "cc-by,gpl", "cc-by,gpl")
    assert (rows[2].n_base, rows[2].base_labels, rows[2].labels) == (0, "", "bsd") and 0.7 < rows[2].score < 1
    assert (rows[3].n_base, rows[3].first_word, rows[3].labels) == (0, None, "")
    assert tuple(rows[4])[1:] == (0, 0, None, None, "", "", 0.0)
    assert license_scan.scan_licenses(corpus(spark, [])).count() == 0


def best_share(text, notice, most_drift=5):
    """The share of a notice's word pairs in order, found by trying every chain of places."""
    pairs, own = (list(zip(w, w[1:])) for w in (re.findall(r"[^\W_]+", t.lower()) for t in (text, notice)))
    best = {}
    for i, pair in enumerate(pairs):
        for at in (k for k, other in enumerate(own) if other == pair):
            drifts = {(j, b): abs((i - at) - (j - b)) for j, b in best if j < i and b < at}
            best[i, at] = 1 + max([0] + [best[c] - d / 4 for c, d in drifts.items() if d <= most_drift])
    return max(best.values(), default=0) / len(own)


def test_notices_are_found_in_order_only(spark):
    rng = random.Random(4)
    bsd = dict(NOTICES)["bsd"].lower().replace(",", "").split()
    # Made-up text: all word pairs of the notice, the last first, with other words between them.
    backwards = " ".join(f"{a} {b} other" for a, b in reversed(list(zip(bsd, bsd[1:]))))
    docs = [(1, backwards), (2, backwards + " " + " ".join(bsd)), (3, (" ".join(bsd[:4]) + " ") * 4000)]
    for i in range(60):
        words = rng.choice(NOTICES)[1].split()
        for _ in range(rng.randrange(12)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choice([[], ["other"], words[at : at + 3], ["some", "more"]])
        docs.append((10 + i, " ".join(words)))
    rows = {r.doc_id: r for r in license_scan.scan_licenses(corpus(spark, docs + docs[:1])).collect()}
    assert (rows[1].labels, rows[2].labels, rows[3].labels) == ("", "bsd", "")
    for doc, text in docs[3:]:
        shares = [(best_share(text, notice), label) for label, notice in NOTICES]
        found = {label for share, label in shares if share >= license_scan.MIN_SHARE}
        assert set(rows[doc].labels.split(",")) - {""} == found | set(rows[doc].base_labels.split(",")) - {""}
        names = [best_share(text, name, 0) for _, name in NAMES]
        assert rows[doc].score == pytest.approx(max(*names, max(shares)[0]))


def test_encoding_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    rng = random.Random(5)
    # Made-up strings of characters that are hard to encode.
    odd = ["".join(rng.choice("ab the  \t\n▁éß漢12%\x00�ing😀") for _ in range(40)) for _ in range(300)]
    docs = texts() + [(1000 + i, t) for i, t in enumerate(odd)]
    rows = {r.doc_id: r for r in sentencepiece_bpe.encode_documents(corpus(spark, docs), default_model()).collect()}
    for doc, text in docs:
        ids = library.encode(text or "")
        assert rows[doc]["ids"] == ids and rows[doc].n_tokens == len(ids)
        assert rows[doc].decoded == library.decode(ids)
    assert sentencepiece_bpe.encode_documents(corpus(spark, []), default_model()).count() == 0


def test_longest_matches_that_fit_need_no_walk():
    with open(default_model(), "rb") as f:
        encoder = sentencepiece_bpe.BacktrackingEncoder(f.read())
    # Without ``iter`` the walk cannot start.
    encoder.matcher = SimpleNamespace(iter_long=encoder.matcher.iter_long)
    for word in ("▁the", "▁and", "▁with"):
        assert encoder.backtrack(word) == encoder.merge(word)


def test_neighbouring_pieces_are_tested_without_merging(monkeypatch):
    with open(default_model(), "rb") as f:
        encoder = sentencepiece_bpe.BacktrackingEncoder(f.read())
    rng = random.Random(5)
    pieces = [p for p in encoder.matcher.keys() if sentencepiece_bpe.SPACE not in p]
    pairs = [(rng.choice(pieces), rng.choice(pieces)) for _ in range(2000)]
    for both in (p for p in rng.sample(pieces, 4000) if len(p) > 2):
        cut = rng.randrange(1, len(both))
        pairs += [(left, right) for left, right in [(both[:cut], both[cut:])] if left in encoder.matcher and right in encoder.matcher]
    expected = [encoder.merge(left + right) == [left, right] for left, right in pairs]
    assert {True, False} == set(expected)
    monkeypatch.setattr(encoder, "merge", None)
    assert [encoder.compatible(left, right) for left, right in pairs] == expected


def test_frequent_stretches_stay_at_hand(monkeypatch):
    with open(default_model(), "rb") as f:
        encoder = sentencepiece_bpe.BacktrackingEncoder(f.read())
    monkeypatch.setattr(sentencepiece_bpe, "CACHE_ENTRIES", 20)
    encoded = []
    stretch_ids = encoder.stretch_ids
    monkeypatch.setattr(encoder, "stretch_ids", lambda text: encoded.append(text) or stretch_ids(text))
    for i in range(200):
        assert encoder.parts["the"] and encoder.parts[f"rare{'x' * (i % 50)}{'y' * (i // 50)}"]
    assert encoded.count("the") == 1
    assert len(encoder.parts) + len(encoder.parts.older) <= 20


def test_quality_rules_reject_noise_and_keep_prose(spark):
    prose = "The harbour was quiet when we came back from the long walk, and nobody asked us where the others had gone. "
    rng = random.Random(2)
    clean = [(i, " ".join(rng.sample((prose * 4).split(), 80))) for i in range(30)]
    noise = "".join(rng.choice("0123456789abcdef#$%") for _ in range(900))
    odd = [(100, " ".join(noise[i : i + 12] for i in range(0, 900, 12))), (101, "buy now " * 90), (102, None), (103, "short")]
    kept = quality_rules.good_documents(corpus(spark, clean + odd), default_model())
    assert kept.columns == corpus(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    assert quality_rules.good_documents(corpus(spark, []), default_model()).count() == 0


def test_quality_rules_compare_documents_of_like_length(spark):
    rng = random.Random(6)
    parts = "the and tion er an re en on at sh nd ing ou th ea ed".split()
    words = ["".join(rng.choices(parts, k=rng.randrange(1, 7))) for _ in range(3000)]

    def prose():
        return rng.choices(words, k=rng.randrange(600, 900))

    clean = [(i, " ".join(prose())) for i in range(300)]
    # Made-up junk: words cut apart by bars.
    junk = [(1000 + i, " ".join(w + " |" * (rng.random() < 0.45) for w in prose())) for i in range(30)]
    kept = {r.doc_id for r in quality_rules.good_documents(corpus(spark, clean + junk), default_model()).collect()}
    assert len([i for i in kept if i < 1000]) >= 297
    assert len([i for i in kept if i >= 1000]) <= 3


def test_quality_rules_keep_scripts_that_fall_back_to_bytes(spark):
    rng = random.Random(8)
    korean = "우리는 오늘 아침 일찍 시장에 가서 신선한 과일과 채소를 샀고 저녁에는 가족과 함께 따뜻한 국을 끓여 먹었다 비가 그친 뒤 하늘이 맑아졌다".split()
    english = "we went to the market early this morning and bought fresh fruit before the rain came over the hills again".split()
    rows = [(i, " ".join(rng.choices(korean if i < 30 else english, k=90))) for i in range(60)]
    # Made-up junk in an English text: signs that the vocabulary lacks.
    rows.append((60, " ".join(rng.choices(english, k=50) + ["".join(chr(0x12000 + rng.randrange(900)) for _ in range(4)) for _ in range(50)])))
    docs = corpus(spark, rows).withColumn("lang", F.when(F.col("doc_id") < 30, "ko").otherwise("en"))
    kept = {r.doc_id for r in quality_rules.good_documents(docs, default_model()).collect()}
    assert kept >= set(range(30)) and 60 not in kept


def test_text_measures():
    known = quality_rules._WordTokens(open(default_model(), "rb").read())
    text = "a b c d a b c\nx | y\n \nx | y"
    assert quality_rules.measure_text(text, known)[:5] == (13, 13, 2, 1, 12)


def test_toxicity_is_learnt_and_seen_through_disguise(spark):
    rng = random.Random(4)
    words = "the harbour was quiet when they came back from long walks idly and nobody minded other boats".split()
    # Made-up insult that only toxic rows hold.
    rows = [(i, " ".join(rng.choices(words, k=40) + ["blorgit"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tests = [(1, "you bl0rg1t"), (2, "b l o r g i t they came"), (3, "the quiet harbour"), (4, None), (5, "blooorgit!")]
    docs = labelled.select("doc_id", "text").unionByName(corpus(spark, tests).select((F.col("doc_id") + 1000).alias("doc_id"), "text"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labelled).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert [scores[1000 + i] >= 0.5 for i in range(1, 6)] == [True, True, False, False, True]
    unlabelled = toxicity.score_toxicity(docs, labelled.limit(0))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_labelled_rows_are_picked_without_moving_texts(spark, scratch, monkeypatch):
    corpus(spark, [(i, f"text {i}") for i in range(9)]).write.parquet(f"{scratch}/documents.parquet")
    spark.range(9).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(f"{scratch}/labels.parquet")
    given = []
    whole = toxicity.score_toxicity
    monkeypatch.setattr(toxicity, "score_toxicity", lambda docs, labelled: given.append(labelled) or whole(docs, labelled))
    toxicity.toxicity_report(spark, scratch)
    plan = given[0].select("hash")._jdf.queryExecution().optimizedPlan().toString()
    # The hash is taken below the join, so that only ids and hashes take part in it.
    assert "xxhash64" in plan.split("Join", 1)[1] and "xxhash64" not in plan.split("Join", 1)[0]


def test_source_targets_are_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100), ("c", 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Of 450 words "a" (weight 3) stops at 20 and null (3) at 200; the other 230 go by weights 1 and 2.
    assert found == pytest.approx({"a": 20, "b": 230 / 3, "c": 460 / 3, None: 200})


def test_mix_meets_targets_and_repeats(spark):
    docs = corpus(spark)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        # Documents are taken whole, so half of the largest is the least that can be promised.
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= max(r["size"] for r in own) / 2
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs.repartition(3)).collect(), key=str)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(corpus(spark, [])).count() == 0


def test_unequal_shares_set_the_inclusion_rate(spark):
    sized = spark.range(20000).select(
        F.lit("s").alias("source"), F.col("id").alias("doc_id"), F.lit(1).alias("size"), F.when(F.col("id") % 2 == 0, 0.2).otherwise(0.6).alias("share")
    )
    cut = mixing.sample_cuts(sized, 7).first()
    rank = mixing._rank(F.col("share"), F.col("doc_id"), F.col("size"), 7)
    taken = {r.share: r["count"] for r in sized.where(rank <= cut.last_rank).groupBy("share").count().collect()}
    assert sum(taken.values()) == pytest.approx(8000, abs=2)
    assert taken[0.2] == pytest.approx(2000, rel=0.06) and taken[0.6] == pytest.approx(6000, rel=0.03)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[10:40] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5001, None), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] * 16), (5005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, table.where("vec_id % 100 = 0 or vec_id in (9, 5005)"), 20).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, ids in by_query.items():
        score = vectors.astype(float) @ vectors[query].astype(float)
        true = [i for i in np.lexsort((np.arange(3000), -score.round(9))) if i != query][:20]
        hits += len(set(true) & set(ids))
    assert len(by_query) == 31 and all(len(ids) == 20 for ids in by_query.values())
    assert hits >= 0.9 * 20 * 31
    equal = [i for i in by_query[9] if 9 < i < 40]
    assert len(equal) > 5 and equal == list(range(10, 10 + len(equal)))
    assert vector_search.nearest(table.limit(0), table, 20).count() == 0
