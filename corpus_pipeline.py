"""Prepare the ``documents`` table for training, from raw text to token ids.

Each stage takes the documents that the previous one kept and returns the
documents it keeps, with the same columns; the last returns their token ids,
the decoded text and digests of both.
The result of every stage is written to the cluster's shared folder, so a
failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.line_dedup import dedup_lines
from aerolake.llm.mixing import mixed_documents
from aerolake.llm.quality_rules import good_documents
from aerolake.llm.sentencepiece_bpe import encode_documents
from aerolake.llm.simhash_dedup import one_per_group
from aerolake.llm.tables import default_model, read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fertility rules reject."""
    return good_documents(docs, default_model())


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; ``n_chars`` follows the text."""
    kept = dedup_lines(docs).select(
        F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("doc.text")).alias("kept_text"), "doc"
    )
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_per_group(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed_documents(docs)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document of the mix."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
