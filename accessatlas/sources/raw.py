"""Raw landings: typed readers and the latest-landing rule.

Every raw table holds one landing per object and snapshot day, written by an
extractor that retries (exact copies) and re-lands late (a second landing of
the same object and day with a later ``landed_at``, which is the valid one).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas of the raw tables. Reading with a declared schema skips
# footer inference on every file and keeps an absent table typed.
RAW_SCHEMAS: dict[str, str] = {
    "capacity_feed": (
        "id string, displayName string, name string, sku string, region string, "
        "state string, snapshot_date string, landed_at timestamp"),
    "workspace_feed": (
        "id string, name string, type string, state string, capacityId string, "
        "snapshot_date string, landed_at timestamp"),
    "workspace_access": (
        "workspaceId string, accessDenied boolean, error string, "
        "accessDetails array<struct<principal:struct<id:string,displayName:string,"
        "type:string,userDetails:struct<userPrincipalName:string>>,"
        "workspaceAccessDetails:struct<workspaceRole:string>>>, "
        "snapshot_date string, landed_at timestamp"),
    "scanner_payload": (
        "scan_id string, snapshot_date string, landed_at timestamp, payload string"),
    "onelake_security": (
        "workspaceId string, workspaceName string, itemId string, itemName string, "
        "itemType string, accessDenied boolean, coverageStatus string, error string, "
        "roles array<struct<id:string,name:string,decisionRules:array<struct<"
        "effect:string,permission:array<struct<attributeName:string,"
        "attributeValueIncludedIn:array<string>>>,constraints:struct<columns:array<"
        "struct<tablePath:string,columnNames:array<string>,columnEffect:string,"
        "columnAction:array<string>>>,rows:array<struct<tablePath:string,value:string>>>>>,"
        "members:struct<microsoftEntraMembers:array<struct<objectId:string,"
        "objectType:string>>,fabricItemMembers:array<struct<sourcePath:string>>>>>, "
        "snapshot_date string, landed_at timestamp"),
    "model_security": (
        "workspaceId string, workspaceName string, itemId string, itemName string, "
        "itemType string, coverageStatus string, error string, tableCount int, "
        "roleMemberStatus string, roleMemberError string, "
        "roles array<struct<name:string,description:string,modelPermission:string,"
        "tablePermissions:array<struct<name:string,filterExpression:string,"
        "columnPermissions:array<struct<name:string,metadataPermission:string>>>>,"
        "members:array<struct<memberName:string,graphId:string,memberType:string>>>>, "
        "snapshot_date string, landed_at timestamp"),
    "directory_objects": (
        "id string, odata_type string, displayName string, userPrincipalName string, "
        "mail string, accountEnabled boolean, department string, jobTitle string, "
        "userType string, appId string, snapshot_date string, landed_at timestamp"),
    "member_pages": (
        "groupId string, page int, error string, members array<struct<id:string,"
        "displayName:string,userPrincipalName:string,type:string>>, "
        "snapshot_date string, landed_at timestamp"),
    "run_log": (
        "snapshot_date string, snapshot_ts string, step string, status string, "
        "records int, detail string"),
    "access_entities": (
        "principal_id string, entity_id string, entity_type string, "
        "snapshot_date string, landed_at timestamp"),
}

# Columns whose equality marks two rows as copies of one landing (retries).
COPY_COLUMNS: dict[str, list[str] | None] = {
    "capacity_feed": ["id", "landed_at", "snapshot_date"],
    "workspace_feed": ["id", "landed_at", "snapshot_date"],
    "workspace_access": ["workspaceId", "landed_at", "snapshot_date"],
    "scanner_payload": ["payload", "landed_at", "snapshot_date"],
    "onelake_security": ["itemId", "landed_at", "snapshot_date"],
    "model_security": ["itemId", "landed_at", "snapshot_date"],
    "directory_objects": ["id", "landed_at", "snapshot_date"],
    "member_pages": None,
    "run_log": None,
    "access_entities": None,
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; an absent table reads as an empty typed frame."""
    schema = raw_schema(name)
    try:
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def blank_to_null(col: Column | str) -> Column:
    """NULL for NULL or the empty string, the value otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)


def lower_id(col: Column | str) -> Column:
    """Lower-cased id with blank read as NULL."""
    return F.lower(blank_to_null(col))


def latest_landing(df: DataFrame, key: Column, copy_columns: Sequence[str] | None = None,
                   keep_key: bool = False) -> DataFrame:
    """Rows of each object's latest landing per day, exact copies once.

    ``key`` names the object (already lower-cased by the caller). Rows whose
    ``landed_at`` equals the greatest of their (snapshot_date, key) survive;
    copies (rows equal on ``copy_columns``, or on every column) count once.

    The greatest landing is found with a partial aggregate and joined back,
    not with a window. NULL keys form their own object.

    Tables with ``copy_columns`` hold an object's whole state in one wide row,
    so a day has few rows of it: they are shuffled once, by object, and copies
    are dropped where they lie. Other tables may hold very many small rows of one
    object: adaptive execution can split its join partition, and copies are
    found by a shuffle of their own.
    """
    keyed = (df.withColumn("_object_key", key)
             .withColumn("_object", F.coalesce(F.concat(F.lit("="), "_object_key"), F.lit(""))))
    latest = (keyed.groupBy(F.col("snapshot_date").alias("_l_day"), F.col("_object").alias("_l_object"))
              .agg(F.max("landed_at").alias("_latest_at")))
    # No landing is later than the latest, so both conditions mean the same; only
    # an equality would make the landing time a part of the key that rows are dealt by.
    is_latest = F.col("landed_at") >= F.col("_latest_at") if copy_columns else F.col("landed_at") == F.col("_latest_at")
    joined = keyed.join(latest, (F.col("snapshot_date") == F.col("_l_day")) & (F.col("_object") == F.col("_l_object"))
                        & is_latest).drop("_l_day", "_l_object", "_latest_at")
    subset = ["snapshot_date", "_object", *copy_columns] if copy_columns else None
    deduped = joined.dropDuplicates(subset).drop("_object")
    return deduped if keep_key else deduped.drop("_object_key")


def order_key(parts: Iterable[tuple[Column, bool]]) -> list[Column]:
    """Sort key fields for ``keep_first``: NULLs last, descending by negation.

    Each part is (expression, ascending). Descending parts must be numeric.
    """
    fields: list[Column] = []
    for i, (expr, ascending) in enumerate(parts):
        fields.append(expr.isNull().alias(f"_n{i}"))
        fields.append((expr if ascending else -expr).alias(f"_o{i}"))
    return fields


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[Column, bool]],
               columns: Sequence[str]) -> DataFrame:
    """One row per key: the first under ``order`` (NULLs last), ties broken
    by the remaining columns in order (NULLs last), so the survivor never
    depends on row order.

    A single ``min(struct)`` aggregate: partial aggregation runs before the
    shuffle, so a key holding a large share of the rows still costs one
    small record per map task.
    """
    rest = [c for c in columns if c not in keys]
    tie_break = [(F.col(c), True) for c in rest]
    # The tie break holds every column as it is, so no row carries them twice.
    first = F.min(F.struct(*order_key([*order, *tie_break]))).alias("_first")
    return df.groupBy(*keys).agg(first).select(
        *keys, *[F.col("_first")[f"_o{i}"].alias(c) for i, c in enumerate(rest, len(order))])


def landed_micros(col: str = "landed_at") -> Column:
    """Landing time as a number, so it can be ordered descending in a struct."""
    return F.unix_micros(F.col(col))
