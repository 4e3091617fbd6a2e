"""Extraction-time checks on landed data: who is referenced, what to scan,
which security reads are missing, and what each scan outcome really was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessatlas.functions.scales import ONELAKE_ITEM_TYPES, SEMANTIC_MODEL
from accessatlas.functions.text import classify_error, is_guid_shaped
from accessatlas.operators.silver import latest_scan_payloads, onelake_status
from accessatlas.sources.raw import COPY_COLUMNS, latest_landing

_USER_REFS = "array<struct<graphId:string,principalType:string>>"


def scan_user_refs(scanner_payload: DataFrame) -> DataFrame:
    """Entries (snapshot_date, u) of every list named ``users`` in the latest
    scans, however deep it lies. Landings of a workspace at the same time with
    the same entries count once.

    The text is cut before each such list. A list is parsed from its part, of
    which parsing ignores the rest; a list that holds another one is cut short
    there, and is parsed from the whole text that follows.
    """
    # Lists are taken out where the payloads are read, so that no payload is shuffled.
    parts = scanner_payload.select("snapshot_date", "landed_at", F.lower(F.get_json_object("payload", "$.id")).alias("workspace_id"),
                                   F.split("payload", r'"users"\s*:').alias("parts"))
    rest = lambda i: F.concat_ws('"users":', F.slice("parts", i + 1, F.size("parts")))
    lists = F.transform("parts", lambda part, i: F.when(
        (i > 0) & part.rlike(r"^\s*\["), F.coalesce(F.from_json(part, _USER_REFS), F.from_json(rest(i), _USER_REFS))))
    landed = parts.select("snapshot_date", "landed_at", "workspace_id",
                          F.flatten(F.filter(lists, lambda users: users.isNotNull())).alias("users"))
    latest = latest_landing(landed, F.col("workspace_id"), ["users", "landed_at", "snapshot_date"])
    return latest.select("snapshot_date", F.explode("users").alias("u"))


def referenced_principals(workspace_access: DataFrame, scanner_payload: DataFrame,
                          onelake_security: DataFrame) -> DataFrame:
    """Every principal id a grant or membership references, per day.

    Sources in order: workspace role holders, ``users`` lists of the scan at any
    depth, data-access role members. The type hint is the smallest non-empty hint of the earliest
    source that has one.
    """
    ws = (latest_landing(workspace_access, F.lower("workspaceId"), COPY_COLUMNS["workspace_access"])
          .select("snapshot_date", F.explode("accessDetails").alias("d"))
          .select("snapshot_date", F.col("d.principal.id").alias("raw_id"),
                  F.col("d.principal.type").alias("hint"), F.lit(1).alias("source")))
    scan = scan_user_refs(scanner_payload).select(
        "snapshot_date", F.col("u.graphId").alias("raw_id"), F.col("u.principalType").alias("hint"), F.lit(2).alias("source"))
    lake = (latest_landing(onelake_security, F.lower("itemId"), COPY_COLUMNS["onelake_security"])
            .select("snapshot_date", F.explode("roles").alias("r"))
            .select("snapshot_date", F.explode("r.members.microsoftEntraMembers").alias("m"))
            .select("snapshot_date", F.col("m.objectId").alias("raw_id"),
                    F.col("m.objectType").alias("hint"), F.lit(3).alias("source")))
    refs = (ws.unionByName(scan).unionByName(lake)
            .where(F.length("raw_id") > 0)
            .select("snapshot_date", F.lower("raw_id").alias("principal_id"),
                    F.when(F.col("hint") != "", F.col("hint")).alias("hint"), "source"))
    # Earliest source with a hint, then its smallest hint: one min over a struct.
    hinted = F.when(F.col("hint").isNotNull(), F.struct(F.col("source"), F.col("hint")))
    return (refs.groupBy("snapshot_date", "principal_id")
            .agg(F.min(hinted).alias("_h"),
                 F.countDistinct("source").cast("int").alias("sources"))
            .select("snapshot_date", "principal_id",
                    F.col("_h.hint").alias("type_hint"),
                    is_guid_shaped(F.col("principal_id")).alias("is_guid_shaped"),
                    "sources"))


def unresolved_principals(referenced: DataFrame, directory_objects: DataFrame) -> DataFrame:
    """Referenced ids with no directory row that day: deleted or foreign."""
    known = directory_objects.select("snapshot_date", F.lower("id").alias("principal_id")).distinct()
    return (referenced.join(known, ["snapshot_date", "principal_id"], "left_anti")
            .select("snapshot_date", "principal_id", "type_hint", "is_guid_shaped"))


def scannable_workspaces(workspaces: DataFrame) -> DataFrame:
    """Workspaces to submit for scanning: missing state counts as Active."""
    state = F.coalesce(F.when(F.col("state") != "", F.col("state")), F.lit("Active"))
    return (workspaces.where(state == "Active")
            .select("snapshot_date", "workspace_id", "workspace_name"))


def security_scan_targets(items: DataFrame, scanner_payload: DataFrame) -> DataFrame:
    """Lakehouse-like items and semantic models whose security must be read."""
    names = (latest_scan_payloads(scanner_payload)
             .select("snapshot_date", F.lower(F.col("fields")["id"]).alias("workspace_id"),
                     F.col("fields")["name"].alias("workspace_name"))
             .groupBy("snapshot_date", "workspace_id")
             .agg(F.min("workspace_name").alias("workspace_name")))
    target = (F.when(F.col("item_type").isin(ONELAKE_ITEM_TYPES), F.lit("OneLake"))
              .when(F.col("item_type") == SEMANTIC_MODEL, F.lit("Model")))
    return (items.withColumn("target", target).where(F.col("target").isNotNull())
            .join(names, ["snapshot_date", "workspace_id"], "left")
            .select("snapshot_date", "item_id", "item_type", "item_name", "workspace_id",
                    "workspace_name", "target"))


def missing_security_scans(targets: DataFrame, onelake_security: DataFrame,
                           model_security: DataFrame) -> DataFrame:
    """Targets with no security landing that day, and landings nobody targeted."""
    lake = onelake_security.select("snapshot_date", F.lower("itemId").alias("item_id"),
                                   F.col("itemType").alias("item_type"),
                                   F.lit("OneLake").alias("target"))
    model = model_security.select("snapshot_date", F.lower("itemId").alias("item_id"),
                                  F.col("itemType").alias("item_type"),
                                  F.lit("Model").alias("target"))
    landed = lake.unionByName(model).where(F.col("item_id").isNotNull())
    missing = (targets.select("snapshot_date", "item_id", "item_type", "target")
               .join(landed.select("snapshot_date", "item_id", "target").distinct(),
                     ["snapshot_date", "item_id", "target"], "left_anti"))
    untargeted = (landed.join(targets.select("snapshot_date", "item_id"),
                              ["snapshot_date", "item_id"], "left_anti")
                  .groupBy("snapshot_date", "item_id")
                  .agg(F.min("item_type").alias("item_type"))
                  .withColumn("target", F.lit("Untargeted")))
    return missing.unionByName(untargeted)


def classify_coverage(onelake_security: DataFrame) -> DataFrame:
    """Each data-access scan outcome re-derived from its error text."""
    latest = latest_landing(onelake_security, F.lower("itemId"), COPY_COLUMNS["onelake_security"])
    rows = latest.select(
        "snapshot_date", F.lower("itemId").alias("item_id"),
        onelake_status(F.col("coverageStatus"), F.col("accessDenied")).alias("landed_status"),
        "error")
    rows = rows.withColumn("derived_status", classify_error(F.col("error"), F.col("landed_status")))
    # One row per item and day: when a latest landing still has differing
    # rows, the smallest (landed, derived) pair is reported.
    return (rows.groupBy("snapshot_date", "item_id")
            .agg(F.min(F.struct("landed_status", "derived_status")).alias("_s"))
            .select("snapshot_date", "item_id",
                    F.col("_s.landed_status").alias("landed_status"),
                    F.col("_s.derived_status").alias("derived_status"),
                    (F.col("_s.derived_status") == F.col("_s.landed_status")).alias("agrees")))


def decode_model_definition(definitions: DataFrame) -> DataFrame:
    """Decode base64 definition parts into role and table counts.

    Input: snapshot_date, item_id, parts array<struct<path, payload>>. The
    first part whose path ends with '.bim' is decoded; a missing part or a
    body that is not a JSON object gives status Error and NULL counts.
    """
    bim = F.try_element_at(F.filter("parts", lambda p: p["path"].endswith(".bim")), F.lit(1))
    text = F.try_to_binary(bim["payload"], F.lit("base64")).cast("string")
    doc = F.from_json(text, "struct<model:struct<roles:array<string>,tables:array<string>>>")
    is_object = F.coalesce(F.regexp_like(text, F.lit(r"^\s*\{")), F.lit(False)) & doc.isNotNull()
    return (definitions
            .select("snapshot_date", "item_id", is_object.alias("_ok"), doc.alias("_doc"))
            .select("snapshot_date", "item_id",
                    F.when(F.col("_ok"), F.lit("Ok")).otherwise(F.lit("Error")).alias("status"),
                    F.when(F.col("_ok"), F.coalesce(F.size("_doc.model.roles"), F.lit(0))).alias("role_count"),
                    F.when(F.col("_ok"), F.coalesce(F.size("_doc.model.tables"), F.lit(0))).alias("table_count")))


def extraction_summary(days: DataFrame, counts: list[DataFrame]) -> DataFrame:
    """Per day, what the extraction could and could not see.

    ``days`` has one snapshot_date per row; each frame in ``counts`` has
    snapshot_date plus count columns; absent days count 0.
    """
    out = days
    names: list[str] = []
    for frame in counts:
        out = out.join(frame, ["snapshot_date"], "left")
        names += [c for c in frame.columns if c != "snapshot_date"]
    return out.select("snapshot_date",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
