"""Workspace role changes between consecutive days, kept current as role
landings stream in.

Landings fold into a latest-landing state per (day, workspace). The changes
of every touched day, and of the day after it (whose previous day may have
changed), are recomputed from the state and rewritten by day.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accessatlas.operators.changes import role_changes
from accessatlas.operators.gold import fact_workspace_role
from accessatlas.operators.silver import silver_workspace_roles
from accessatlas.sources import store as st
from accessatlas.sources.raw import COPY_COLUMNS, raw_schema
from accessatlas.streaming.state import fold_latest, read_stream, stream_root

CHANGE_COLUMNS = ["snapshot_date", "prev_snapshot_date", "workspace_id", "principal_id", "prev_level",
                  "new_level", "prev_role", "new_role", "change_type"]


def fold_access_batch(batch: DataFrame, root: str) -> None:
    spark = batch.sparkSession
    fold_latest(batch, root, "access_landings", F.lower("workspaceId"), COPY_COLUMNS["workspace_access"])
    landings = (spark.read.parquet(st.store_path(root, "access_landings"))
                .select(*raw_schema("workspace_access").fieldNames()))
    # Days are compared along those with any role. What can change are the
    # touched days and, for each of them, the next day with roles.
    days = sorted(r[0] for r in fact_workspace_role(silver_workspace_roles(landings)).select("snapshot_date").distinct().collect())
    touched = {r[0] for r in batch.select("snapshot_date").distinct().collect()}
    affected = touched | {days[at] for at in (bisect_right(days, d) for d in touched) if at < len(days)}
    needed = affected | {days[at - 1] for at in (bisect_left(days, d) for d in affected) if at}
    rows = landings.where(F.col("snapshot_date").isin(sorted(needed)))
    changes = role_changes(fact_workspace_role(silver_workspace_roles(rows)), rows)
    out = st.materialize(changes.where(F.col("snapshot_date").isin(sorted(affected))))
    for d in sorted(affected):
        st.replace_day(out.where(F.col("snapshot_date") == d), root, "role_changes", d)


def start(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None,
          available_now: bool = True):
    source = read_stream(spark, data_dir, "workspace_access", max_files)
    writer = (source.writeStream.foreachBatch(lambda df, _: fold_access_batch(df, root))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_role_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the stream over everything that has arrived, then return the changes."""
    folder = stream_root(spark, data_dir, "role_changes", root)
    start(spark, data_dir, folder).awaitTermination()
    schema = StructType.fromDDL(
        "snapshot_date string, prev_snapshot_date string, workspace_id string, principal_id string, prev_level int,"
        " new_level int, prev_role string, new_role string, change_type string")
    return st.read_table(spark, folder, "role_changes", schema).select(*CHANGE_COLUMNS)
