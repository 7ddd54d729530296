"""Quality rules on tokeniser fertility.

A public vocabulary, built on ordinary text, cuts clean prose into fewer and
more varied tokens than markup, shouting or noise.  Three measures of a
document use this: characters per token, the share of tokens that fall back
to single bytes, and the entropy of its tokens.  What is usual differs by
language, and long documents differ less from each other than short ones.  So
the bands for characters per token and for entropy are placed around the
middle of all documents of the same language and a similar length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.joins import sized_broadcast
from aerolake.llm.tables import BLANKS, default_model, read_table, stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# Distinct words whose tokens a task keeps at hand.
CACHE_ENTRIES = 300_000

# Bands: standard deviations below and above the median characters per token, the least width of
# both sides as a share of that median, and the same below the median entropy, there in bits.
BELOW, ABOVE = 6.0, 12.0
LEAST_BELOW, LEAST_ABOVE = 0.05, 0.5
ENTROPY_BELOW, LEAST_ENTROPY_BELOW = 2.5, 0.2
# Few documents say little about what is usual: bands of n documents are wider by this over the root of n, ...
FEW = 2.0
# ... and their median characters per token counts as much as the language's when they are so many.
EVEN = 10
# Byte tokens beyond the usual share: scripts that the vocabulary lacks always fall back to bytes.
MORE_BYTES = 0.2
# Holds whatever is usual.
MIN_ENTROPY = 3.5

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, n_byte_tokens long, token_entropy double"
)


class _WordTokens(dict):
    """Numbers the words it is asked for and keeps the tokens of each."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.tokens: list[list[int]] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.tokens)
        self.tokens.append(self.model.encode(word.decode()))
        return number

    def trim(self) -> None:
        if len(self) > CACHE_ENTRIES:
            self.clear()
            self.tokens.clear()


def repeated_window_words(words: np.ndarray) -> int:
    """Words inside 3-word windows that occur twice or more in ``words`` (numbered words)."""
    if len(words) < 4:
        return 0
    base = int(words.max()) + 1
    pairs = words[:-2] * base + words[1:-1]
    if base >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, group, count = np.unique(pairs * base + words[2:], return_inverse=True, return_counts=True)
    again = count[group] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def measure_text(text: str, known: _WordTokens) -> tuple:
    """The measures of one text, in the order of ``MEASURES``."""
    words = text.encode().split()
    numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    tokens = np.fromiter(chain.from_iterable(map(known.tokens.__getitem__, numbers.tolist())), np.int64)
    counts = np.bincount(tokens)
    shares = counts[counts > 0] / max(1, len(tokens))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(numbers),
        len(tokens),
        int(known.is_byte[tokens].sum()),
        float(-(shares * np.log2(shares)).sum()),
    )


def measure_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with a struct column ``measures`` over each row's whole text."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [field.split()[0] for field in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _WordTokens(model.value)
        for texts in batches:
            rows = []
            for text in texts:
                rows.append(measure_text(text or "", known))
                known.trim()
            yield pd.DataFrame(rows, columns=names)

    return docs.withColumn("measures", measures("text"))


def fails_base_rules() -> Column:
    """Fewer than 50 words, or more than half of them in repeated 3-word windows."""
    m = F.col("measures")
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > 50 * m.n_words)


def length_class() -> Column:
    """Documents whose token counts have the same number of binary digits are of similar length."""
    return F.length(F.bin("measures.n_tokens"))


def usual_bands(measured: DataFrame) -> DataFrame:
    """Usual characters per token, least usual entropy and most usual byte share for each language and length.

    The spread is taken from the upper half of the documents, because noise
    gathers in the lower half.  Where few documents have a length, the middle
    leans on the whole language, so that lone noise does not make itself usual.
    """
    per_token = F.try_divide("measures.word_chars", "measures.n_tokens")
    spread, entropy_spread = ((F.col(c)[1] - F.col(c)[0]) / 0.6745 for c in ("q", "e"))
    language = Window.partitionBy("band_lang")

    def leaning(median: Column) -> Column:
        whole = F.sum(F.col("n") * median).over(language) / F.sum("n").over(language)
        return (F.col("n") * median + EVEN * whole) / (F.col("n") + EVEN)

    middle, entropy = F.col("middle"), F.col("e")[0]
    wider = 1 + FEW / F.sqrt("n")
    return (
        measured.where(~fails_base_rules())
        .groupBy(F.col("lang").alias("band_lang"), length_class().alias("band_length"))
        .agg(
            F.percentile_approx(per_token, [0.5, 0.75], 10_000).alias("q"),
            F.percentile_approx("measures.token_entropy", [0.5, 0.75], 10_000).alias("e"),
            F.percentile_approx(F.try_divide("measures.n_byte_tokens", "measures.n_tokens"), 0.5, 10_000).alias("b"),
            F.count("*").alias("n"),
        )
        .withColumn("middle", leaning(F.col("q")[0]))
        .withColumn("usual_bytes", leaning(F.col("b")))
        .select(
            "band_lang",
            "band_length",
            (middle - wider * F.greatest(BELOW * spread, LEAST_BELOW * middle)).alias("lowest"),
            (middle + wider * F.greatest(ABOVE * spread, LEAST_ABOVE * middle)).alias("highest"),
            (entropy - wider * F.greatest(ENTROPY_BELOW * entropy_spread, F.lit(LEAST_ENTROPY_BELOW))).alias("lowest_entropy"),
            (F.col("usual_bytes") + MORE_BYTES).alias("highest_bytes"),
        )
    )


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``lang`` and ``measures``.

    Of the documents that pass the base rules those inside all bands are kept.
    ``measured`` is read twice; store it first.  Null and empty texts fail.
    A null language is a language of its own.  Repeated rows are judged alike.
    """
    bands = stored(usual_bands(measured), "fertility-bands")
    m = F.col("measures")
    failed = fails_base_rules()
    per_token = F.try_divide(m.word_chars, m.n_tokens)
    usual = (
        per_token.between(F.col("lowest"), F.col("highest"))
        & (m.n_byte_tokens <= F.col("highest_bytes") * m.n_tokens)
        & (m.token_entropy >= F.greatest("lowest_entropy", F.lit(MIN_ENTROPY)))
    )
    same = F.col("lang").eqNullSafe(F.col("band_lang")) & (length_class() == F.col("band_length"))
    return (
        measured.join(sized_broadcast(bands), same, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(usual, F.lit(False)))
        .drop(*bands.columns)
    )


def good_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The rows of ``docs`` that pass the rules, unchanged."""
    rows = docs.select(F.struct("*").alias("doc"), "text", "lang")
    measured = stored(measure_documents(rows, model_file).drop("text"), "fertility-measures")
    return judge(measured).where("kept").select("doc.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(measure_documents(docs, default_model()).drop("text"), "fertility-measures")
    judged = judge(measured)
    return judged.select("doc_id", "lang", "measures.*", "base_failed", "kept")
