"""Text rules: first non-empty value, trimming, guest and dynamic-filter tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers of a dynamic (per-user) row filter in a model role's DAX filter.
DYNAMIC_FILTER_MARKERS = ["USERPRINCIPALNAME", "USERNAME(", "CUSTOMDATA"]

# Marker of a guest account in a user principal name (case-sensitive).
GUEST_UPN_MARKER = "#EXT#"

# Per-family item access fields, in the order the first non-empty one wins.
ACCESS_RIGHT_FIELDS = [
    "artifactUserAccessRight",
    "datasetUserAccessRight",
    "reportUserAccessRight",
    "dashboardUserAccessRight",
    "dataflowUserAccessRight",
    "datamartUserAccessRight",
    "groupUserAccessRight",
]


def first_non_empty(*cols: Column) -> Column:
    """The first value that is neither NULL nor the empty string."""
    return F.coalesce(*[F.when(c != "", c) for c in cols])


def strip_ws(col: Column) -> Column:
    """Trim surrounding white space of any kind (tabs, newlines, Unicode)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def cut(col: Column, n: int) -> Column:
    """First ``n`` characters, with NULL or the empty string giving NULL."""
    return F.when(F.length(col) > 0, F.substring(col, 1, n))


def is_dynamic_filter(expr: Column) -> Column:
    upper = F.upper(expr)
    cond = None
    for marker in DYNAMIC_FILTER_MARKERS:
        c = upper.contains(marker)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def is_guest(user_type: Column, upn: Column) -> Column:
    """Guest when the user type is 'guest' (any case) or the UPN carries #EXT#."""
    return (F.coalesce(F.lower(user_type) == "guest", F.lit(False))
            | F.coalesce(upn.contains(GUEST_UPN_MARKER), F.lit(False)))


def is_guid_shaped(col: Column) -> Column:
    return F.coalesce((F.length(col) == 36) & col.contains("-"), F.lit(False))


def classify_error(error: Column, landed_status: Column) -> Column:
    """Scan outcome re-derived from the landed error text.

    Empty error keeps the landed status; a disabled feature is
    FeatureDisabled; else the first 'HTTP <code>' decides: 401/403
    AccessDenied, 400/404 NotSupported, anything else (or none) Error.
    """
    code = F.regexp_extract(error, r"HTTP (\d+)", 1)
    return (F.when(F.coalesce(F.length(error), F.lit(0)) == 0, landed_status)
            .when(error.contains("UniversalSecurityFeatureDisabled"), F.lit("FeatureDisabled"))
            .when(code.isin("401", "403"), F.lit("AccessDenied"))
            .when(code.isin("400", "404"), F.lit("NotSupported"))
            .otherwise(F.lit("Error")))


def split_list(col: Column, sep: str = ";") -> Column:
    """';'-split, trimmed, blanks dropped, first occurrence kept; NULL gives []."""
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), sep), lambda x: F.trim(x))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))
