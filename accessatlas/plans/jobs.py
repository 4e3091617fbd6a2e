"""Daily batch jobs over the snapshot store.

The store is a folder of parquet tables partitioned by ``snapshot_date``
(see ``accessatlas.sources.store``): ``raw/<table>`` for landed snapshots,
``silver/<table>``, ``gold/<table>`` for facts and whole-table dimensions,
and ``run_log`` for the jobs' own telemetry. Every job writes one day with
dynamic partition overwrite, so a rerun replaces that day and nothing else.

Where the store lives: the ``store`` argument, else the session setting
``spark.accessatlas.store.dir``, else a folder per data folder under the
session's checkpoint folder (the shared ``spark.checkpoint.dir``), else
under the SQL warehouse folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from accessatlas.operators import changes, gold, health, validation
from accessatlas.plans.model import AccessModel
from accessatlas.session import checkpoint_dir
from accessatlas.sources import store as st
from accessatlas.sources.raw import COPY_COLUMNS, RAW_TABLES, latest_landing, raw_schema, read_raw

STORE_CONF = "spark.accessatlas.store.dir"

# Object key column of each raw table (lower-cased when landing); None keeps
# every distinct row. The scan's key is the "id" field inside the payload.
OBJECT_KEYS = {
    "capacity_feed": "id",
    "workspace_feed": "id",
    "workspace_access": "workspaceId",
    "scanner_payload": "payload.id",
    "onelake_security": "itemId",
    "model_security": "itemId",
    "directory_objects": "id",
    "access_entities": "principal_id",
    "member_pages": None,
    "run_log": None,
}


def object_key(table: str):
    name = OBJECT_KEYS[table]
    if name == "payload.id":
        return F.get_json_object("payload", "$.id")
    return F.col(name)

SILVER_TABLES = [
    "silver_capacities", "silver_workspaces", "silver_workspace_roles", "silver_items",
    "silver_item_permissions", "silver_rls_members", "silver_onelake_coverage",
    "silver_onelake_roles", "silver_onelake_rules", "silver_onelake_constraints",
    "silver_onelake_members", "silver_model_rules", "silver_model_roles", "silver_model_coverage",
    "silver_principals", "silver_group_members", "silver_groups",
]

# Facts stored per day by the gold job, under their query names. The silver
# security tables are republished unchanged as the star's facts (the
# row-level-security membership, data-access role, member, rule and
# coverage facts, and the model security coverage fact).
GOLD_FACTS = [
    "bridge_group_membership", "fact_workspace_role", "fact_item_permission", "fact_data_security",
    "access_paths", "fact_access_summary", "silver_rls_members", "silver_onelake_roles",
    "silver_onelake_members", "silver_onelake_rules", "silver_onelake_coverage", "silver_model_coverage",
    "fact_effective_access",
]
GOLD_DIMENSIONS = ["dim_capacity", "dim_workspace", "dim_item", "dim_principal", "dim_date"]

RUN_LOG_SCHEMA = StructType([
    StructField("snapshot_date", StringType()), StructField("snapshot_ts", StringType()),
    StructField("step", StringType()), StructField("status", StringType()),
    StructField("records", IntegerType()), StructField("detail", StringType())])


DAILY_STEPS = ["00_land_raw_snapshots", "05_transform_silver", "06_build_gold", "07_build_changes", "08_validate"]


def store_root(spark: SparkSession, data_dir: str, store: str | None = None) -> str:
    if store:
        return store
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured
    tag = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/accessatlas-store/{tag}"


def latest_day(spark: SparkSession, data_dir: str) -> str:
    row = read_raw(spark, data_dir, "workspace_feed").agg(F.max("snapshot_date")).first()
    if row is None or row[0] is None:
        raise ValueError(f"no snapshot days in {data_dir}")
    return row[0]


def log_step(spark: SparkSession, root: str, day: str, step: str, status: str, records: int = 0,
             detail: str = "") -> None:
    """Append one telemetry row for a step (detail cut at 2,000 characters)."""
    ts = dt.datetime.now(dt.timezone.utc).isoformat()
    row = spark.createDataFrame([(day, ts, step, status, int(records), (detail or "")[:2000])], RUN_LOG_SCHEMA)
    row.write.mode("append").partitionBy("snapshot_date").parquet(st.store_path(root, "run_log"))


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Landing
# ---------------------------------------------------------------------------


def landed(table: str, df: DataFrame) -> DataFrame:
    """Rows kept when landing: latest landing per object and day, copies once,
    rows without an object key dropped."""
    if OBJECT_KEYS[table] is None:
        return df.dropDuplicates()
    key = object_key(table)
    keyed = df.where(F.length(key) > 0)
    return latest_landing(keyed, F.lower(key), COPY_COLUMNS[table])


def land_raw_snapshots(spark: SparkSession, data_dir: str, day: str | None = None,
                       store: str | None = None) -> DataFrame:
    """Land every raw table into the store per day, latest landing per object.

    Returns rows_in and rows_kept per (table_name, snapshot_date). With
    ``day`` only that day is landed; other stored days stay as they are.
    """
    root = store_root(spark, data_dir, store)
    out: list[DataFrame] = []
    for table in RAW_TABLES:
        raw = read_raw(spark, data_dir, table)
        if day is not None:
            raw = raw.where(F.col("snapshot_date") == day)
        kept = landed(table, raw)
        if day is None:
            st.write_days(kept, f"{root}/raw", table)
        else:
            st.replace_day(kept, f"{root}/raw", table, day)
        stored = st.read_table(spark, f"{root}/raw", table, kept.schema)
        if day is not None:
            stored = stored.where(F.col("snapshot_date") == day)
        rows_in = raw.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows_in"))
        rows_kept = stored.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows_kept"))
        out.append(rows_in.join(rows_kept, ["snapshot_date"], "left")
                   .select(F.lit(table).alias("table_name"), "snapshot_date", "rows_in",
                           F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept")))
    result = out[0]
    for frame in out[1:]:
        result = result.unionByName(frame)
    return result


def landed_raw(spark: SparkSession, root: str, day: str) -> dict[str, DataFrame]:
    """One landed day of every raw table, read back from the store."""
    frames = {}
    for table in RAW_TABLES:
        schema = raw_schema(table)
        frames[table] = st.read_day(spark, f"{root}/raw", table, day, schema).select(*schema.fieldNames())
    return frames


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------


def store_silver(model: AccessModel, root: str, days: list[str]) -> list[tuple[str, str, int]]:
    """Store every silver table of ``model`` for ``days``; row counts per day."""
    spark = model.spark
    counts: list[tuple[str, str, int]] = []
    for table in SILVER_TABLES:
        df = getattr(model, table)
        if len(days) == 1:
            counts.append((table, days[0], st.replace_day(df, f"{root}/silver", table, days[0])))
            continue
        st.write_days(df.where(F.col("snapshot_date").isin(days)), f"{root}/silver", table)
        stored = (st.read_table(spark, f"{root}/silver", table, df.schema)
                  .where(F.col("snapshot_date").isin(days))
                  .groupBy("snapshot_date").count().collect())
        found = {r[0]: r[1] for r in stored}
        counts += [(table, d, int(found.get(d, 0))) for d in days]
    return counts


def transform_silver_day(spark: SparkSession, data_dir: str, day: str | None = None,
                         store: str | None = None, raw: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build and store every silver table for one day; replaces only that day.

    Returns (table_name, snapshot_date, row_count) per silver table.
    """
    root = store_root(spark, data_dir, store)
    day = day or latest_day(spark, data_dir)
    if raw is None:
        raw = {t: read_raw(spark, data_dir, t).where(F.col("snapshot_date") == day) for t in RAW_TABLES}
    model = AccessModel(spark, data_dir, raw=raw)
    counts = store_silver(model, root, [day])
    log_step(spark, root, day, "05_transform_silver", "Succeeded", sum(c[2] for c in counts),
             f"{len(counts)} silver tables stored")
    return _counts(spark, counts, "table_name string, snapshot_date string, row_count bigint")


def ensure_silver(spark: SparkSession, data_dir: str, root: str, day: str) -> None:
    """Store silver for every raw day up to ``day`` that the store lacks."""
    wanted = [r[0] for r in read_raw(spark, data_dir, "workspace_feed")
              .where(F.col("snapshot_date") <= day).select("snapshot_date").distinct().collect()]
    have = set(st.stored_days(spark, f"{root}/silver", "silver_workspaces"))
    missing = sorted(d for d in wanted if d not in have)
    if not missing:
        return
    raw = {t: read_raw(spark, data_dir, t).where(F.col("snapshot_date").isin(missing)) for t in RAW_TABLES}
    store_silver(AccessModel(spark, data_dir, raw=raw), root, missing)


def stored_model(spark: SparkSession, data_dir: str, root: str, days) -> AccessModel:
    """A model whose silver tables are the stored ones, restricted by ``days``."""
    tables = {}
    for table in SILVER_TABLES:
        tables[table] = st.read_table(spark, f"{root}/silver", table).where(days)
    return AccessModel(spark, data_dir, tables=tables)


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------


def ensure_gold(spark: SparkSession, data_dir: str, root: str, day: str) -> None:
    """Store paths and summary for every silver day before ``day`` that lacks
    them: the calendar and the comparison with the previous day need them."""
    have = set(st.stored_days(spark, f"{root}/gold", "fact_access_summary"))
    missing = [d for d in st.stored_days(spark, f"{root}/silver", "silver_workspaces") if d < day and d not in have]
    if missing:
        model = stored_model(spark, data_dir, root, F.col("snapshot_date").isin(missing))
        st.write_days(model.access_paths, f"{root}/gold", "access_paths")
        st.write_days(model.fact_access_summary, f"{root}/gold", "fact_access_summary")


def build_gold_day(spark: SparkSession, data_dir: str, day: str | None = None,
                   store: str | None = None) -> DataFrame:
    """Store one day's gold facts and rewrite the dimensions over days up to it.

    Days missing from the store are built first. Returns
    (table_name, row_count): rows stored for the day (facts) or all rows
    (dimensions).
    """
    root = store_root(spark, data_dir, store)
    day = day or latest_day(spark, data_dir)
    ensure_silver(spark, data_dir, root, day)
    ensure_gold(spark, data_dir, root, day)
    of_day = stored_model(spark, data_dir, root, F.col("snapshot_date") == day).keeping()
    upto = stored_model(spark, data_dir, root, F.col("snapshot_date") <= day)
    counts: list[tuple[str, int]] = []
    for name in GOLD_FACTS:
        counts.append((name, st.replace_day(getattr(of_day, name), f"{root}/gold", name, day)))
    of_day.release()
    for name in GOLD_DIMENSIONS:
        if name == "dim_date":
            # The calendar is every stored path day up to this one.
            paths = st.read_table(spark, f"{root}/gold", "access_paths").where(F.col("snapshot_date") <= day)
            df = gold.dim_date(paths.select("snapshot_date"))
        else:
            df = getattr(upto, name)
        st.write_whole(df, f"{root}/gold", name)
        counts.append((name, st.read_table(spark, f"{root}/gold", name).count()))
    log_step(spark, root, day, "06_build_gold", "Succeeded", sum(c[1] for c in counts),
             f"{len(counts)} gold tables stored")
    return _counts(spark, counts, "table_name string, row_count bigint")


def store_changes(spark: SparkSession, root: str, day: str) -> int:
    """Store the access changes of ``day`` and of the stored day after it.

    A late day changes its successor's previous day, so the successor's
    changes are recomputed too (backfill).
    """
    summary = st.read_table(spark, f"{root}/gold", "fact_access_summary")
    days = sorted(st.stored_days(spark, f"{root}/gold", "fact_access_summary"))
    later = [d for d in days if d > day]
    targets = [day] + later[:1]
    diff = changes.fact_access_change(summary)
    stored = 0
    for target in targets:
        n = st.replace_day(diff.where(F.col("snapshot_date") == target), f"{root}/gold", "fact_access_change",
                           target)
        if target == day:
            stored = n
    return stored


def store_validation(spark: SparkSession, root: str, day: str, raw: dict[str, DataFrame]) -> int:
    principals = st.read_day(spark, f"{root}/silver", "silver_principals", day)
    summary = st.read_day(spark, f"{root}/gold", "fact_access_summary", day)
    checked = validation.fact_validation(principals, raw["access_entities"], summary)
    return st.replace_day(checked, f"{root}/gold", "fact_validation", day)


def daily_access_refresh(spark: SparkSession, data_dir: str, day: str | None = None,
                         store: str | None = None) -> DataFrame:
    """The whole daily job for one day, restartable after a stop.

    Steps run in order, each only after the previous succeeded, each logging
    one run_log row under its own name. A rerun restarts at the first step
    that is not healthy for the day; a finished day is redone in full, so that
    it takes in what landed again. fact_run_health is published even when a
    step fails.
    """
    root = store_root(spark, data_dir, store)
    day = day or latest_day(spark, data_dir)
    healthy = healthy_steps(spark, root, day)
    done = set(takewhile(healthy.__contains__, DAILY_STEPS))
    if len(done) == len(DAILY_STEPS):
        done = set()
    results: list[tuple[str, int]] = []
    step = DAILY_STEPS[0]
    try:
        if step not in done:
            landing = land_raw_snapshots(spark, data_dir, day, root)
            log_step(spark, root, day, step, "Succeeded", int(landing.agg(F.sum("rows_kept")).first()[0] or 0))
        raw = landed_raw(spark, root, day)
        step = "05_transform_silver"
        if step in done:
            results += read_counts(spark, root, "silver", SILVER_TABLES, day)
        else:
            results += [(r[0], r[2]) for r in transform_silver_day(spark, data_dir, day, root, raw=raw).collect()]
        step = "06_build_gold"
        if step in done:
            results += read_counts(spark, root, "gold", GOLD_FACTS, day)
            results += [(d, st.read_table(spark, f"{root}/gold", d).count()) for d in GOLD_DIMENSIONS]
        else:
            results += [(r[0], r[1]) for r in build_gold_day(spark, data_dir, day, root).collect()]
        step = "07_build_changes"
        if step in done:
            results += read_counts(spark, root, "gold", ["fact_access_change"], day)
        else:
            results.append(("fact_access_change", store_changes(spark, root, day)))
            log_step(spark, root, day, step, "Succeeded", results[-1][1])
        step = "08_validate"
        results.append(("fact_validation", store_validation(spark, root, day, raw)))
        log_step(spark, root, day, step, "Succeeded", results[-1][1])
        empty = [name for name, count in results if count == 0]
        if empty:
            log_step(spark, root, day, "08_validate.non_empty", "Warning", len(empty),
                     "empty tables: " + ", ".join(sorted(empty)))
    except Exception as exc:
        log_step(spark, root, day, step, "Failed", 0, f"{type(exc).__name__}: {exc}")
        publish_run_health(spark, root)
        raise
    publish_run_health(spark, root)
    return _counts(spark, results, "table_name string, row_count bigint")


def read_counts(spark: SparkSession, root: str, layer: str, tables: list[str], day: str) -> list[tuple[str, int]]:
    return [(t, st.read_day(spark, f"{root}/{layer}", t, day).count()) for t in tables]


def healthy_steps(spark: SparkSession, root: str, day: str) -> set[str]:
    """Steps of ``day`` whose latest attempt is healthy in the stored run log."""
    log = st.read_table(spark, root, "run_log", RUN_LOG_SCHEMA).where(F.col("snapshot_date") == day)
    rows = health.fact_run_health(log).where(F.col("is_healthy") & (F.col("status") != "NotRun"))
    return {r[0] for r in rows.select("step").collect()}


def publish_run_health(spark: SparkSession, root: str) -> None:
    log = st.read_table(spark, root, "run_log", RUN_LOG_SCHEMA)
    st.write_days(health.fact_run_health(log), f"{root}/gold", "fact_run_health")


# ---------------------------------------------------------------------------
# Incremental dimension merge
# ---------------------------------------------------------------------------


def merge_workspace_dimension(stored: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Fold one day's workspace rows into a stored workspace dimension.

    First/last seen widen to include the day; attributes come from the day
    only when it is later than the stored last day, so a late older day
    never overwrites newer attributes. One full outer join on workspace_id.
    """
    attrs = [c for c in gold.DIM_WORKSPACE_COLUMNS if c != "workspace_id"]
    s = stored.select("workspace_id", *[F.col(c).alias(f"s_{c}") for c in attrs],
                      F.col("first_seen_date").alias("s_first"), F.col("last_seen_date").alias("s_last"))
    d = day_rows.select("workspace_id", *[F.col(c).alias(f"d_{c}") for c in attrs],
                        F.col("snapshot_date").alias("d_day"))
    both = s.join(d, ["workspace_id"], "full_outer")
    take_day = F.col("s_last").isNull() | (F.col("d_day").isNotNull() & (F.col("d_day") > F.col("s_last")))
    return both.select(
        "workspace_id",
        *[F.when(take_day, F.col(f"d_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in attrs],
        F.least("s_first", "d_day").alias("first_seen_date"),
        F.greatest("s_last", "d_day").alias("last_seen_date"))


DIMENSION_BUCKETS = 64


def bucketed(dimension: DataFrame) -> DataFrame:
    return dimension.withColumn("bucket", F.pmod(F.xxhash64("workspace_id"), F.lit(DIMENSION_BUCKETS)).cast("int"))


def store_dimension(dimension: DataFrame, path: str) -> None:
    """Store a workspace dimension in buckets of its key, replacing only those it has rows for."""
    (bucketed(dimension).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def merge_dimension_day(day_rows: DataFrame, path: str) -> list[int]:
    """Fold one day's workspace rows into the dimension stored at ``path``.

    Only buckets in which a row changes are written anew; they are returned. A
    late day mostly lies between the first and last days already known, and so
    changes little.
    """
    spark = day_rows.sparkSession
    stored = bucketed(spark.read.parquet(path).drop("bucket"))
    merged = st.materialize(bucketed(merge_workspace_dimension(stored, day_rows)))

    def sums(rows: DataFrame, name: str) -> DataFrame:
        content = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in sorted(merged.columns)])
        return rows.groupBy("bucket").agg(F.sum(content.cast("decimal(38,0)")).alias(name))

    changed = (sums(merged, "new").join(sums(stored, "old"), "bucket", "left")
               .where(~F.col("new").eqNullSafe(F.col("old"))))
    buckets = sorted(r["bucket"] for r in changed.select("bucket").collect())
    if buckets:
        store_dimension(merged.where(F.col("bucket").isin(buckets)).drop("bucket"), path)
    st.discard(merged)
    return buckets
