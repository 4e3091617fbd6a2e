"""Run health kept current while telemetry rows stream in.

Each micro-batch is stored under its batch id (a replayed batch overwrites
itself, so rows are never repeated), and the health rows of the days it
touches are recomputed from every stored row of those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.operators.health import fact_run_health
from accessatlas.sources import store as st
from accessatlas.streaming.state import read_stream, stream_root


def fold_log_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{st.store_path(root, 'log')}/batch={batch_id}")
    days = batch.select("snapshot_date").distinct()
    log = spark.read.parquet(st.store_path(root, "log")).drop("batch")
    touched = log.join(F.broadcast(days), ["snapshot_date"])
    health = st.materialize(fact_run_health(touched))
    st.write_days(health, root, "run_health")


def start(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None,
          available_now: bool = True):
    source = read_stream(spark, data_dir, "run_log", max_files)
    writer = (source.writeStream.foreachBatch(lambda df, i: fold_log_batch(df, i, root))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_run_health(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the stream over everything that has arrived, then return run health."""
    folder = stream_root(spark, data_dir, "run_health", root)
    start(spark, data_dir, folder).awaitTermination()
    return spark.read.parquet(st.store_path(folder, "run_health")).select(
        "snapshot_date", "snapshot_ts", "step", "step_order", "status", "records", "detail", "is_healthy")
