"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.session import checkpoint_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share. A session on one
    machine that names none gets a new temporary one."""
    folder = checkpoint_dir(spark)
    if not folder and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="accessatlas-"))
        folder = checkpoint_dir(spark)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


#: Tables of at most this many rows of a few numbers are sent to every executor.
BROADCAST_ROWS = 500_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows`` of a few numbers, marked to be sent to every executor where they are few."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def pick_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join the few documents named in ``wanted`` (one row per doc_id) without
    moving the other texts, or by a shuffle where ``wanted`` is large."""
    return docs.join(sent_if_small(wanted), "doc_id")
