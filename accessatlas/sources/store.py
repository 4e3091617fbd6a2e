"""The per-day snapshot store and lineage cuts.

Tables are parquet folders partitioned by ``snapshot_date``. Writing a day
uses dynamic partition overwrite, so rerunning a day replaces that day only
and leaves every other day's files untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accessatlas.session import checkpoint_dir


# Where ``materialize`` stored the tables that this process still holds.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result.

    With a checkpoint folder configured (the shared ``spark.checkpoint.dir``
    of the cluster) the rows are written there as parquet and read back, so
    a lost executor never forces a recomputation of earlier rounds. Without
    one the rows are persisted (memory, spilling to disk) and lineage stays
    the fallback.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        path = f"{folder.rstrip('/')}/accessatlas-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        stored = spark.read.parquet(path)
        _STORED[stored] = path
        return stored
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def discard(*tables: DataFrame) -> None:
    """Free the space of intermediate results of ``materialize`` that nothing reads any more."""
    for df in tables:
        path = _STORED.pop(df, None)
        if path is None:
            df.unpersist()
        else:
            remove_folder(df.sparkSession, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself, on whatever store it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def store_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def write_days(df: DataFrame, root: str, table: str) -> None:
    """Replace the days present in ``df``; other stored days stay as they are."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date")
     .parquet(store_path(root, table)))


def write_whole(df: DataFrame, root: str, table: str) -> None:
    """Rewrite a table that is not kept per day (dimensions)."""
    df.write.mode("overwrite").parquet(store_path(root, table))


def replace_day(df: DataFrame, root: str, table: str, day: str) -> int:
    """Store ``df`` as the rows of ``day``, replacing that day only.

    Dynamic overwrite leaves a partition alone when no row is written to it,
    so an empty result clears the day by overwriting the day's folder with
    an empty file that still carries the schema. Returns the rows stored.
    """
    day_rows = df.where(F.col("snapshot_date") == day)
    write_days(day_rows, root, table)
    stored = read_day(df.sparkSession, root, table, day, df.schema).count()
    if stored == 0:
        clear_day(df, root, table, day)
    return stored


def clear_day(df: DataFrame, root: str, table: str, day: str) -> None:
    """Leave the day's folder with one empty file that has the columns of ``df``."""
    empty = df.sparkSession.createDataFrame([], df.schema).drop("snapshot_date")
    empty.coalesce(1).write.mode("overwrite").parquet(f"{store_path(root, table)}/snapshot_date={day}")


def replace_days(df: DataFrame, root: str, table: str, days: Iterable[str]) -> None:
    """Store ``df`` as the rows of ``days`` in one pass; days without rows are
    cleared, and all other stored days keep their files."""
    days, seen = sorted(days), Observation()
    if days:
        write_days(df.where(F.col("snapshot_date").isin(days))
                   .observe(seen, F.collect_set("snapshot_date").alias("days")), root, table)
        for day in sorted(set(days) - set(seen.get.get("days") or [])):
            clear_day(df, root, table, day)


def delete_rows(spark: SparkSession, root: str, table: str, condition: Column) -> dict[str, tuple[int, int]]:
    """Delete the stored rows for which ``condition`` is true, not null.

    Only days that hold such rows are written anew. Returns the number of rows
    deleted and kept per stored day.
    """
    rows, goes = read_table(spark, root, table), F.coalesce(condition, F.lit(False))
    counts = {r[0]: (r[1], r[2]) for r in
              rows.groupBy("snapshot_date").agg(F.count_if(goes), F.count_if(~goes)).collect()}
    hit = [day for day, (deleted, _) in counts.items() if deleted]
    if hit:
        left = materialize(rows.where(F.col("snapshot_date").isin(hit) & ~goes))
        replace_days(left, root, table, hit)
        discard(left)
    return counts


def stored_days(spark: SparkSession, root: str, table: str) -> list[str]:
    """Days present in a stored table (read from partition folders only)."""
    try:
        df = spark.read.parquet(store_path(root, table))
    except AnalysisException:
        return []
    return sorted(r[0] for r in df.select("snapshot_date").distinct().collect())


def read_table(spark: SparkSession, root: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; an absent table is an empty frame of ``schema``."""
    try:
        reader = spark.read.option("mergeSchema", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(store_path(root, table))
    except AnalysisException as exc:
        if schema is not None and ("PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)):
            return spark.createDataFrame([], schema)
        raise


def read_day(spark: SparkSession, root: str, table: str, day: str,
             schema: StructType | None = None) -> DataFrame:
    """One stored day; the literal filter on the partition column prunes the scan."""
    return read_table(spark, root, table, schema).where(F.col("snapshot_date") == day)
