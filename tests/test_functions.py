"""Scalar rules: permission scales, text tests, list splitting, error classes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from accessatlas.functions.scales import (
    access_right_level,
    level_name,
    status_severity,
    workspace_role_level,
)
from accessatlas.functions.text import classify_error, is_dynamic_filter, is_guest, split_list, strip_ws


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("right,level", [
    (None, 0), ("Owner", 5), ("ReadWriteReshare", 4), ("ReadWriteReshareExplore", 4), ("ReadWrite", 3),
    ("ReadExplore", 2), ("Build", 2), ("Read", 1), ("Execute", 1), ("None", 0), ("", 0), ("owner", 0),
    ("ReadCopy", 1),
])
def test_access_right_level(spark, right, level):
    assert one(spark, access_right_level, right) == level


@pytest.mark.parametrize("role,level", [
    ("Admin", 5), ("Member", 4), ("Contributor", 3), ("Viewer", 1), ("admin", 0), (None, 0), ("None", 0)])
def test_workspace_role_level(spark, role, level):
    assert one(spark, workspace_role_level, role) == level


@pytest.mark.parametrize("level,name", [(7, "Admin"), (5, "Admin"), (4, "Reshare"), (3, "Write"), (2, "Build"),
                                        (1, "Read"), (0, "None"), (-1, "None")])
def test_level_name(spark, level, name):
    assert one(spark, level_name, level, "v int") == name


@pytest.mark.parametrize("status,severity", [
    ("Succeeded", 0), ("SUCCESS", 0), ("ok", 0), ("Skipped", 1), ("Warning", 2), ("partial", 2),
    ("Failed", 3), ("ERROR", 3), ("CompletedWithErrors", 2), ("Running", 2)])
def test_status_severity(spark, status, severity):
    assert one(spark, status_severity, status) == severity


@pytest.mark.parametrize("expr,dynamic", [
    ("[Email] = USERPRINCIPALNAME()", True), ("x = username()", True), ("CUSTOMDATA() = 1", True),
    ("[Region] = \"West\"", False), (None, False), ("USERNAME", False)])
def test_dynamic_filter(spark, expr, dynamic):
    assert one(spark, is_dynamic_filter, expr) is dynamic


def test_guest_detection(spark):
    rows = spark.createDataFrame(
        [("Guest", None), ("guest", "a@b"), (None, "x_y#EXT#@t.example"), (None, "x_y#ext#@t.example"),
         ("Member", None), (None, None)], "t string, u string")
    got = [r[0] for r in rows.select(is_guest(F.col("t"), F.col("u"))).collect()]
    assert got == [True, True, True, False, False, False]


def test_strip_ws_removes_tabs_and_newlines(spark):
    assert one(spark, strip_ws, "\t [A] = 1 \n") == "[A] = 1"
    assert one(spark, strip_ws, " \n ") == ""


def test_split_list(spark):
    assert one(spark, split_list, " a; b ;;a; c ") == ["a", "b", "c"]
    assert one(spark, split_list, None) == []
    assert one(spark, split_list, "") == []


@pytest.mark.parametrize("error,landed,derived", [
    (None, "Ok", "Ok"), ("", "Error", "Error"),
    ("HTTP 403 for https://x: Forbidden", "Ok", "AccessDenied"),
    ("HTTP 401 for https://x", "AccessDenied", "AccessDenied"),
    ("HTTP 404 for https://x: not found", "Ok", "NotSupported"),
    ("HTTP 400 for https://x", "Ok", "NotSupported"),
    ("HTTP 500 for https://x", "Ok", "Error"),
    ("HTTP 403 for https://x: UniversalSecurityFeatureDisabled", "Ok", "FeatureDisabled"),
    ("timeout", "Ok", "Error"),
])
def test_classify_error(spark, error, landed, derived):
    df = spark.createDataFrame([(error, landed)], "e string, l string")
    assert df.select(classify_error(F.col("e"), F.col("l"))).first()[0] == derived
