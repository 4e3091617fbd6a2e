"""Shared pieces of the streaming jobs: the file source and keyed state tables.

Each stream is a ``foreachBatch`` sink that folds a micro-batch into state
tables kept as parquet partitioned by (snapshot_date, bucket). A batch
rewrites only the partitions it touches (dynamic overwrite), and every
rewrite is a pure function of the stored rows plus the batch, so replaying a
batch after a restart writes the same rows again: with the stream's
checkpoint this gives no lost and no repeated rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.session import checkpoint_dir
from accessatlas.sources import store as st
from accessatlas.sources.raw import latest_landing, raw_schema

STATE_CONF = "spark.accessatlas.stream.dir"
BUCKETS = 64


def stream_root(spark: SparkSession, data_dir: str, name: str, root: str | None = None) -> str:
    """Folder of one stream's checkpoint and state tables."""
    if root:
        return f"{root.rstrip('/')}/{name}"
    configured = spark.conf.get(STATE_CONF, None)
    base = configured or checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/accessatlas-streams/{tag}/{name}"


def read_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of one raw table as they arrive in ``data_dir``, beside
    each other or as part files in the table's folder."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}*.parquet")


def bucket_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def fold_latest(batch: DataFrame, folder: str, table: str, key: Column, copy_columns: list[str]) -> DataFrame:
    """Fold a batch into a latest-landing state table; return the touched rows.

    The state keeps, per (snapshot_date, object key), the rows of the
    greatest landed_at. Only the (day, bucket) partitions the batch touches
    are read, merged and rewritten. Returns the new state of those
    partitions (materialized), for downstream recomputation.
    """
    spark = batch.sparkSession
    incoming = batch.withColumn("_key", key).withColumn("_bucket", bucket_of(F.col("_key")))
    touched = incoming.select("snapshot_date", "_bucket").distinct()
    stored = st.read_table(spark, folder, table, incoming.schema) if _exists(spark, folder, table) else None
    merged = incoming
    if stored is not None:
        old = stored.join(F.broadcast(touched), ["snapshot_date", "_bucket"])
        merged = old.select(*incoming.columns).unionByName(incoming)
    kept = latest_landing(merged.drop("_key"), key, copy_columns, keep_key=True)
    kept = kept.withColumnRenamed("_object_key", "_key").select(*incoming.columns)
    kept = st.materialize(kept)
    (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date", "_bucket").parquet(st.store_path(folder, table)))
    return kept


def _exists(spark: SparkSession, folder: str, table: str) -> bool:
    try:
        spark.read.parquet(st.store_path(folder, table)).schema
        return True
    except Exception:
        return False
