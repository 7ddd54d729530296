"""Where a job keeps the tables it writes.

Jobs write into the folder the cluster shares for checkpoints
(``spark.checkpoint.dir``), in a sub-folder per Spark application, so
concurrent applications never write over each other and executors on any
host can read what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Read from ``spark.checkpoint.dir``, or from the checkpoint folder set
    on the SparkContext at run time.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


def application_folder(spark: SparkSession, *parts: str) -> str:
    """``<shared root>/aerolake/<application id>/<parts>``."""
    app = spark.sparkContext.applicationId
    return "/".join([shared_root(spark), "aerolake", app, *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder name under this application's folder."""
    return application_folder(spark, *parts, uuid.uuid4().hex[:12])
