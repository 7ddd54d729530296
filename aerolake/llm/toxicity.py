"""Toxicity scores that see through disguised spelling.

Writers hide words as ``1d10t``, ``s t u p i d`` or ``looooser``.  Such stretches
are read as the output of a noisy channel: each character may stand for
itself, for the letter it resembles, for nothing (a separator), or for a
repetition.  The lattice of readings is decoded with the Viterbi algorithm
under a character language model counted from the whole corpus.  A linear
model over the restored words, fitted to labelled documents, gives the score.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.tables import read_table, stored

# Letters of the language model: a-z and the accented letters of Latin-1. 0 is a word boundary, the last any other letter.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SYMBOLS = len(LETTERS) + 2

# Letters that a character is drawn to resemble.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}

# Log-probabilities of the channel.
RESEMBLES, SEPARATES, REPEATS, PARTS_WORDS = -1.0, -0.5, -1.0, -3.0

# Single characters set apart by blanks.
SPACED = re.compile(r"(?<!\S)\S(?:\s+\S(?!\S)){2,}")
PUNCTUATION = ".,;:!?"
TRAILING = PUNCTUATION + "\"')]}>*#$%&|<-_"
# Distinct disguised words that a task keeps at hand.
CACHE_ENTRIES = 100_000

# Labelled documents the linear model is fitted to, at most.
MAX_LABELLED = 20_000


class CharacterModel:
    """Interpolated trigram probabilities of letters within words."""

    def __init__(self, counts: np.ndarray):
        three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
        two, one = three.sum(axis=0), three.sum(axis=(0, 1))
        p1 = (one + 1) / (one + 1).sum()
        p2 = (two + 5 * p1) / (two.sum(axis=1, keepdims=True) + 5)
        self.log = np.log((three + 5 * p2[None]) / (three.sum(axis=2, keepdims=True) + 5)).tolist()
        self.index = {c: i + 1 for i, c in enumerate(LETTERS)}

    def restore(self, text: str) -> str:
        """The likeliest words behind ``text``, joined by blanks.

        Readings that end alike are merged, so their number does not grow with the text.
        """
        other = SYMBOLS - 1
        # (last two symbols, last character written) -> (log-probability, text so far)
        states: dict[tuple[int, int, str], tuple[float, str]] = {(0, 0, " "): (0.0, "")}
        for c in text:
            after: dict[tuple[int, int, str], tuple[float, str]] = {}

            def reach(key: tuple[int, int, str], value: tuple[float, str]) -> None:
                if key not in after or after[key][0] < value[0]:
                    after[key] = value

            for (a, b, last), (score, out) in states.items():
                if c.isalpha():
                    readings = [(c, 0.0)]
                else:
                    readings = [(x, RESEMBLES) for x in LOOKALIKES.get(c, "")]
                    if not c.isdigit():
                        reach((a, b, last), (score + SEPARATES, out))
                        if b:
                            reach((b, 0, " "), (score + PARTS_WORDS + self.log[a][b][0], out + " "))
                for letter, cost in readings:
                    i = self.index.get(letter, other)
                    reach((b, i, letter), (score + cost + self.log[a][b][i], out + letter))
                    if letter == last:
                        reach((a, b, last), (score + cost + REPEATS, out))
            states = after
        return max((score + self.log[a][b][0], out) for (a, b, _), (score, out) in states.items())[1].strip()


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """Letter trigrams over the text of all ``docs``.

    At most ``SYMBOLS ** 3`` (about 200,000) sums reach the caller, whatever
    the size of the corpus.
    """
    table = np.full(256, SYMBOLS - 1)
    table[[i for i in range(256) if not chr(i).isalpha()]] = 0
    for i, c in enumerate(LETTERS):
        table[ord(c)] = i + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                points = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le"), "<u4")
                s = np.where(points < 256, table[np.minimum(points, 255)], SYMBOLS - 1)
                codes = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
                # Between words only the first boundary counts.
                total += np.bincount(codes[(s[1:-1] > 0) | (s[2:] > 0)], minlength=len(total))
        used = np.nonzero(total)[0]
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["code", "n"])

    rows = docs.where(F.col("text").isNotNull()).select("text").mapInArrow(count, "code long, n long")
    counts = np.zeros(SYMBOLS**3, np.int64)
    for row in rows.groupBy("code").agg(F.sum("n").alias("n")).collect():
        counts[row.code] = row.n
    return counts


class Reader:
    """Reads the words of a text, and what disguised ones stand for."""

    def __init__(self, counts: np.ndarray):
        self.model = CharacterModel(counts)
        self.known: dict[str, list[str]] = {}

    def restored(self, word: str) -> list[str]:
        if word not in self.known:
            if len(self.known) >= CACHE_ENTRIES:
                self.known.clear()
            self.known[word] = self.model.restore(word).split()
        return self.known[word]

    def features(self, text: str) -> set[str]:
        """The distinct words of ``text``, marked ``$`` at the end, and their beginnings."""
        text = f"{text.lower()} "
        for mark in PUNCTUATION:
            text = text.replace(f"{mark} ", " ").replace(f"{mark}\n", "\n")
        words = set(text.split())
        marked = {w.rstrip(TRAILING) for w in words if not w.isalpha()}
        odd = [w for w in marked if not w.isalpha() and any(map(str.isalpha, w))]
        words |= marked
        for triple in (c * 3 for c in LETTERS if c * 3 in text):
            odd += [w for w in words if triple in w]
        # Spelling a word out takes at least two different single characters.
        if sum(len(w) == 1 for w in words) > 1:
            odd += [" ".join(m.group().split()) for m in SPACED.finditer(text)]
        for word in odd:
            words.update(self.restored(word))
        return {f"{w}$" for w in words} | {w[:4] for w in words} | {w[:5] for w in words}


def telling_features(sample: DataFrame) -> list[str]:
    """Features that stand in toxic documents too often for chance.

    ``sample`` has ``toxic`` and ``features``.  The evidence of a feature is the
    log-likelihood ratio of its toxic share against that of all documents;
    it must outweigh the number of features tried.
    """
    rate = sample.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return []
    share = F.col("toxic") / F.col("n")
    clean = F.when(share < 1, (1 - share) * F.log(F.when(share < 1, 1 - share) / (1 - rate))).otherwise(0.0)
    counted = (
        sample.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
        .where((F.col("n") > 2) & (share > rate))
        .withColumn("evidence", F.col("n") * (share * F.log(share / rate) + clean))
    )
    counted = stored(counted, "feature-evidence")
    least = np.log(max(1, counted.count()))
    rows = counted.where(F.col("evidence") > float(least)).select("feature")
    return sorted(r.feature for r in rows.collect())


def picked_rows(labelled: DataFrame) -> DataFrame:
    """At most ``MAX_LABELLED`` rows of ``labelled``, those with the smallest hashes of their texts.

    The limit is found on hashes alone.  Rows that share the hash at the limit
    are all left out.
    """
    hashed = labelled.where(F.col("toxic").isNotNull())
    if "hash" not in hashed.columns:
        hashed = hashed.withColumn("hash", F.xxhash64("text"))
    smallest = hashed.select("hash").orderBy("hash").limit(MAX_LABELLED + 1)
    n, last = smallest.agg(F.count("hash"), F.max("hash")).first()
    return hashed if n <= MAX_LABELLED else hashed.where(F.col("hash") < last)


def fit(rows: list[list[int]], labels: np.ndarray, n_features: int, rounds: int = 300) -> np.ndarray:
    """Weights, and the intercept last, by regularised logistic regression."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([i for r in rows for i in r], int)
    weights, steps = np.zeros(n_features + 1), np.full(n_features + 1, 1e-8)
    for _ in range(rounds if len(labels) else 0):
        margin = np.bincount(at, weights[column], len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.append(np.bincount(column, error[at], n_features) + 0.1 * weights[:-1], error.sum())
        steps += slope**2
        weights -= 0.3 * slope / np.sqrt(steps)
    return weights


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is toxic.

    ``labelled`` has ``text`` and ``toxic``; up to ``MAX_LABELLED`` of its rows,
    picked by hash, are used.  Where labels are joined to large texts, add
    ``hash``, the texts' ``xxhash64``, before the join: then only the texts of
    picked rows take part in it.  Only the text decides the score.  Null texts
    are empty and get the score of a text without words.  Repeated rows get
    equal scores.  Without labelled rows every score is 0.5.
    """
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(trigram_counts(docs))

    @F.pandas_udf("array<string>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(counts.value)
        for texts in batches:
            yield pd.Series([list(reader.features(t or "")) for t in texts])

    sample = stored(picked_rows(labelled).select("toxic", features("text").alias("features")), "labelled-features")
    names = telling_features(sample)
    present = F.array_intersect("features", F.from_json(F.lit(json.dumps(names)), "array<string>"))
    rows = sample.select("toxic", present.alias("features")).collect()
    place = {name: i for i, name in enumerate(names)}
    weights = fit([[place[f] for f in r.features] for r in rows], np.array([r.toxic for r in rows], float), len(names))
    model = spark.sparkContext.broadcast((dict(zip(names, weights.tolist())), float(weights[-1])))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader, (weight, intercept) = Reader(counts.value), model.value
        for texts in batches:
            margins = [sum(sorted(weight[f] for f in weight.keys() & reader.features(t or ""))) + intercept for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))))

    return docs.select("doc_id", score("text").alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("label_id"), "toxic")
    learnt = docs.where(~held_out(F.col("doc_id"))).withColumn("hash", F.xxhash64("text"))
    labelled = learnt.join(labels, F.col("doc_id") == F.col("label_id"))
    scored = score_toxicity(docs, labelled.select("text", "toxic", "hash"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
