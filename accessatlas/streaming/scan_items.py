"""The item table kept current while scan payloads stream in.

Each micro-batch folds its payloads into a latest-landing state keyed by
(day, workspace); the item rows of every touched (day, bucket) partition are
rebuilt from that state, so a later re-landing retracts the items of the
landing it supersedes, whatever order batches arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.operators.silver import SILVER_ITEM_COLUMNS, item_rows, scan_item_elements
from accessatlas.sources import store as st
from accessatlas.sources.raw import COPY_COLUMNS, keep_first
from accessatlas.streaming.state import fold_latest, read_stream, stream_root


def workspace_key():
    """The object key of a scan landing: its lower-cased workspace id."""
    return F.lower(F.get_json_object("payload", "$.id"))


def fold_scan_batch(batch: DataFrame, root: str) -> None:
    landings = fold_latest(batch, root, "scan_landings", workspace_key(), COPY_COLUMNS["scanner_payload"])
    rows = (item_rows(scan_item_elements(landings.drop("_key", "_bucket")))
            .withColumn("_bucket", F.pmod(F.xxhash64("workspace_id"), F.lit(64)).cast("int")))
    # One placeholder row (NULL item) per touched partition, so a partition
    # whose landings now hold no items is still rewritten (emptied).
    touched = landings.select("snapshot_date", "_bucket").distinct()
    placeholders = touched.select(*[F.lit(None).cast("string").alias(c) if c != "snapshot_date" else F.col(c)
                                    for c in SILVER_ITEM_COLUMNS], "_bucket")
    (rows.select(*SILVER_ITEM_COLUMNS, "_bucket").unionByName(placeholders)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date", "_bucket").parquet(st.store_path(root, "scan_item_rows")))


def current_items(spark: SparkSession, root: str) -> DataFrame:
    """silver_items over the folded state: one row per (day, item)."""
    rows = (spark.read.parquet(st.store_path(root, "scan_item_rows")).drop("_bucket")
            .where(F.col("item_id").isNotNull()))
    return keep_first(rows, ["snapshot_date", "item_id"], [(F.col("workspace_id"), True)],
                      SILVER_ITEM_COLUMNS).select(*SILVER_ITEM_COLUMNS)


def start(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None,
          available_now: bool = True):
    source = read_stream(spark, data_dir, "scanner_payload", max_files)
    writer = (source.writeStream.foreachBatch(lambda df, _: fold_scan_batch(df, root))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_scan_items(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the stream over everything that has arrived, then return the items."""
    folder = stream_root(spark, data_dir, "scan_items", root)
    start(spark, data_dir, folder).awaitTermination()
    return current_items(spark, folder)
