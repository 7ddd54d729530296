"""Reading the corpus tables and storing intermediate ones.

Intermediate tables are written as Parquet into the folder that the cluster
shares (``spark.checkpoint.dir``), so a lost executor costs only the tasks
it was running and later steps never recompute earlier ones.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.plans.folders import fresh_folder

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The white space that separates words: blank and the control characters 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder name below ``spark.checkpoint.dir``.

    A single-process session without that setting gets a temporary folder;
    on a cluster the setting is required.
    """
    try:
        return fresh_folder(spark, *parts)
    except RuntimeError:
        if not (spark.sparkContext.master == "local" or spark.sparkContext.master.startswith("local[")):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        return fresh_folder(spark, *parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    only_ascii = F.char_length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def default_model() -> str:
    """The 32k SentencePiece merge model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
