"""The common permission scale and the other fixed vocabularies.

Levels: None 0, Read 1, Build/Explore 2, Write 3, Reshare 4, Admin/Owner 5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Workspace roles on the permission scale (exact, case-sensitive names).
WORKSPACE_ROLE_LEVELS = {"Admin": 5, "Member": 4, "Contributor": 3, "Viewer": 1}

# Access-right tokens: first substring match wins, in this order.
ACCESS_RIGHT_LEVELS = [
    (("Owner",), 5),
    (("Reshare",), 4),
    (("Write",), 3),
    (("Build", "Explore"), 2),
    (("Read", "Execute"), 1),
]

# Level names, strongest first.
WRITE_LEVEL = 3
LEVEL_NAMES = [(5, "Admin"), (4, "Reshare"), (3, "Write"), (2, "Build"), (1, "Read")]

# Grant sources of an access path.
WORKSPACE_ROLE = "WorkspaceRole"
DIRECT_ITEM_GRANT = "DirectItemGrant"
ONELAKE_ROLE = "OneLakeRole"

# Risk flags, in the order they are joined.
RISK_FLAGS = [
    "GuestAccess",
    "OrphanedPrincipal",
    "ServicePrincipalWriteAccess",
    "ItemResharePrivilege",
    "BroadGroupGrant",
    "GroupGrantOnSecuredData",
    "RlsBypassedByWriteAccess",
]

# Item types whose data-access roles are read, and the model type.
ONELAKE_ITEM_TYPES = ["Lakehouse", "Warehouse", "SQLDatabase", "MirroredDatabase"]
SEMANTIC_MODEL = "SemanticModel"

# Broad-group expansion limit: groups with more transitive members keep
# their grant rows but are not expanded into member paths.
BROAD_GROUP_THRESHOLD = 5000


def workspace_role_level(role: Column) -> Column:
    """Workspace role name to level; anything else (or NULL) is 0."""
    expr = F.lit(0)
    for name, level in reversed(list(WORKSPACE_ROLE_LEVELS.items())):
        expr = F.when(role == name, F.lit(level)).otherwise(expr)
    return F.coalesce(expr, F.lit(0)).cast("int")


def access_right_level(right: Column) -> Column:
    """Access-right token to level by case-sensitive substring, first match wins."""
    expr = F.when(right.isNull(), F.lit(0))
    for tokens, level in ACCESS_RIGHT_LEVELS:
        cond = None
        for token in tokens:
            c = right.contains(token)
            cond = c if cond is None else (cond | c)
        expr = expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(0)).cast("int")


def level_name(level: Column, none_value: str | None = "None") -> Column:
    """Level to name: 5 or more Admin, 4 Reshare, 3 Write, 2 Build, 1 Read."""
    expr = F.when(level >= 5, F.lit("Admin"))
    for lvl, name in LEVEL_NAMES[1:]:
        expr = expr.when(level == lvl, F.lit(name))
    return expr.otherwise(F.lit(none_value))


def level_from_name(name: Column) -> Column:
    """Inverse of ``level_name`` for the five names, 0 otherwise."""
    expr = F.lit(0)
    for lvl, nm in LEVEL_NAMES:
        expr = F.when(name == nm, F.lit(lvl)).otherwise(expr)
    return expr


# Run-status severity: success 0, skipped 1, warning 2, failed 3; unknown 2.
STATUS_SEVERITY = {
    "success": 0, "succeeded": 0, "ok": 0,
    "skipped": 1,
    "warning": 2, "warn": 2, "partial": 2,
    "failed": 3, "failure": 3, "error": 3,
}
SEVERITY_STATUS = {0: "Success", 1: "Skipped", 2: "Warning", 3: "Failed"}


def status_severity(status: Column) -> Column:
    lowered = F.lower(status)
    expr = F.lit(2)
    for token, sev in STATUS_SEVERITY.items():
        expr = F.when(lowered == token, F.lit(sev)).otherwise(expr)
    return expr.cast("int")


def severity_status(severity: Column) -> Column:
    expr = F.lit("NotRun")
    for sev, name in SEVERITY_STATUS.items():
        expr = F.when(severity == sev, F.lit(name)).otherwise(expr)
    return expr
