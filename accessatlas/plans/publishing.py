"""Publishing the reporting star: write all tables, audit them, then switch over.

Every version has a folder of its own. Reports read the newest version named
in the list of published ones, so they never see half of one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.plans import catalog, jobs
from accessatlas.plans.star import DIMENSION_OF
from accessatlas.sources.store import remove_folder, store_path

DIMENSIONS = ["dim_date", "dim_principal", "dim_item", "dim_workspace", "dim_capacity"]
FACTS = [
    "bridge_group_membership", "fact_effective_access", "fact_access_summary", "fact_access_change",
    "fact_workspace_role", "fact_item_permission", "fact_data_security", "fact_validation", "fact_run_health",
    "silver_rls_members", "silver_model_coverage", "silver_onelake_roles", "silver_onelake_members",
    "silver_onelake_rules", "silver_onelake_coverage",
]
#: Relationships beside those of each fact's day, principal and item: from, column, to, key there.
FURTHER = [
    ("fact_workspace_role", "workspace_id", "dim_workspace", "workspace_id"),
    ("dim_item", "workspace_id", "dim_workspace", "workspace_id"),
    ("dim_workspace", "capacity_id", "dim_capacity", "capacity_id"),
    ("bridge_group_membership", "group_id", "dim_principal", "principal_id"),
    ("silver_onelake_members", "role_id", "silver_onelake_roles", "role_id"),
]
AUDIT_SCHEMA = ("from_table string, from_column string, to_table string, from_rows bigint, null_keys bigint,"
                " unmatched_rows bigint, repeated_keys bigint")


def relationships(tables: dict[str, DataFrame]) -> list[tuple[str, str, str, str]]:
    """(from_table, from_column, to_table, its key) for the tables of the star."""
    return [(fact, key, DIMENSION_OF[key], key) for fact in FACTS
            for key in ("snapshot_date", "principal_id", "item_id") if key in tables[fact].columns] + FURTHER


def audit_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per relationship: rows of from_table, those with a null key, those
    whose key to_table lacks, and the keys that to_table holds more than once.

    Keys are counted before they are joined, so a key that very many rows share
    costs no more than any other. All relationships share one join.
    """
    spark, related = tables["dim_date"].sparkSession, relationships(tables)

    def counted(columns: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
        """Rows per key of each (table, list of columns)."""
        every = None
        for table, keys in columns:
            pairs = F.array(*[F.struct(F.lit(k).alias("column"), F.col(k).cast("string").alias("key")) for k in keys])
            rows = (tables[table].select(F.explode(pairs).alias("p")).groupBy("p.column", "p.key").count()
                    .select(F.lit(table).alias(names[0]), F.col("column").alias(names[1]), "key", F.col("count").alias(names[2])))
            every = rows if every is None else every.unionByName(rows)
        return every

    used: dict[str, list[str]] = {}
    for table, column, _, _ in related:
        used.setdefault(table, []).append(column)
    held = sorted({(to, key) for _, _, to, key in related})
    wanted = F.broadcast(spark.createDataFrame(
        related, "from_table string, from_column string, to_table string, to_column string"))  # one row per relationship
    keys = counted([(to, [key]) for to, key in held], ["to_table", "to_column", "held"]).where("key is not null")
    repeated = keys.groupBy("to_table").agg(F.count_if(F.col("held") > 1).alias("repeated_keys"))
    found = (counted(list(used.items()), ["from_table", "from_column", "rows"]).join(wanted, ["from_table", "from_column"])
             .join(keys, ["to_table", "to_column", "key"], "left")
             .groupBy("from_table", "from_column", "to_table")
             .agg(F.sum("rows").alias("from_rows"), F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_keys"),
                  F.sum(F.when(F.col("key").isNotNull() & F.col("held").isNull(), F.col("rows"))).alias("unmatched_rows")))
    return (wanted.drop("to_column").join(found, ["from_table", "from_column", "to_table"], "left").join(repeated, "to_table", "left")
            .fillna(0, ["from_rows", "null_keys", "unmatched_rows", "repeated_keys"])
            .select("from_table", "from_column", "to_table", "from_rows", "null_keys", "unmatched_rows", "repeated_keys"))


def publish_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the star's tables below ``root`` and publish them if no dimension
    repeats a key; else nothing changes for reports. Returns the audit."""
    spark, version = tables["dim_date"].sparkSession, uuid.uuid4().hex
    folder, stored = f"{root}/star/{version}", {}
    for name, table in tables.items():
        table.write.parquet(store_path(folder, name))
        stored[name] = spark.read.parquet(store_path(folder, name))
    audit = spark.createDataFrame(audit_relationships(stored).collect(), AUDIT_SCHEMA)  # one row per relationship
    if audit.where("to_table like 'dim_%' and repeated_keys > 0").isEmpty():
        (spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], "version string, published_at timestamp")
         .coalesce(1).write.mode("append").parquet(f"{root}/star/published"))
    else:
        remove_folder(spark, folder)
    return audit


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the star as last published."""
    version = spark.read.parquet(f"{root}/star/published").agg(F.max_by("version", "published_at")).first()[0]
    return spark.read.parquet(store_path(f"{root}/star/{version}", table))


def publish_star_model(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Publish the 20 tables of the star over all days, and return the audit of its 41 relationships."""
    tables = {name: getattr(catalog, name)(spark, data_dir) for name in DIMENSIONS + FACTS}
    return publish_tables(tables, jobs.store_root(spark, data_dir, store))
