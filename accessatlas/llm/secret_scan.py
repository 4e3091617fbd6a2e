"""Secrets in texts, found through an inverted index of trigrams.

From each rule's pattern follow trigrams that any match must hold: one of
several sets, each of them whole. Intersecting the postings of a set gives the
documents worth scanning for the rule. A rule without such trigrams scans all.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.llm.common import documents

# Kinds of secrets in the order in which equal starts are listed: pattern, and
# the group with the least length that makes a match count.
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "github": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    "google": (r"AIza[A-Za-z0-9_-]{35}", 0, 39),
    "jwt": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 30),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 27),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
}
BASE_KINDS = ["assign", "access", "hex"]
MOST_STRINGS = 64


def _strings(item: tuple) -> tuple[list[str], bool]:
    """Strings that a part of a pattern begins with, and whether they are all of it."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return [chr(value).lower()], True
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return sorted({chr(c).lower() for _, c in value}), True
    if kind == "SUBPATTERN":
        runs = _runs(value[-1])
        return runs[0], len(runs) == 1
    if kind == "BRANCH":
        runs = [_runs(branch) for branch in value[1]]
        return [s for r in runs for s in r[0]], all(len(r) == 1 for r in runs)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        runs = _runs(value[2])
        return (["", *runs[0]], True) if len(runs) == 1 else ([""], False)
    return [""], False


def _runs(items) -> list[list[str]]:
    """For each stretch of a pattern that has few forms, the strings it can be."""
    runs = [[""]]
    for item in items:
        strings, whole = _strings(item)
        joined = sorted({a + b for a, b in product(runs[-1], strings)})
        if len(joined) <= MOST_STRINGS:
            runs[-1] = joined
        else:
            runs.append(strings)
        if not whole:
            runs.append([""])
    return runs


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams: a text with a match holds all of one set.
    Empty when the pattern has matches without any sure trigram."""
    run = max(_runs(re._parser.parse(pattern)), key=lambda strings: min(map(len, strings)))
    sets = [{s[i : i + 3] for i in range(len(s) - 2)} for s in run]
    return [s for s in sets if not any(other < s for other in sets)] if all(sets) else []


def candidate_documents(docs: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """doc_id and the kinds whose trigram query the document satisfies."""
    clauses = [(kind, k, gram, len(grams)) for kind, sets in queries.items() for k, grams in enumerate(sets) for gram in grams]
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, gram string, size int")
    grams = F.array(*[F.lit(g) for g in sorted({c[2] for c in clauses})])
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    postings = lower.select("doc_id", F.explode(F.filter(grams, lambda g: F.contains(F.col("lower"), g))).alias("gram")).distinct()
    return (postings.join(F.broadcast(wanted), "gram").groupBy("doc_id", "kind", "clause", "size").count()
            .where("count = size").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(kind: str) -> Column:
    """Matches of a kind in ``text`` as structs of start, order, end, kind."""
    pattern, group, least = RULES[kind]
    pieces = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), 0).alias("hit"),
                          F.regexp_extract_all("text", F.lit(pattern), group).alias("value"))
    order = list(RULES).index(kind)
    empty = "cast(array() AS array<struct<start:int,ord:int,end:int,kind:string>>)"
    found = F.aggregate(
        pieces, F.expr(f"named_struct('at', 0, 'spans', {empty})"),
        lambda state, x: F.struct(
            (state["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))).alias("at"),
            F.when(F.length(x["value"]) >= least, F.concat(state["spans"], F.array(F.struct(
                (state["at"] + F.length(x["gap"])).alias("start"), F.lit(order).alias("ord"),
                (state["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"), F.lit(kind).alias("kind")))))
            .otherwise(state["spans"]).alias("spans")),
        lambda state: state["spans"])
    return F.when(F.col("text").rlike(pattern), found).otherwise(F.expr(empty))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts per base kind, a digest of their spans, and
    all spans as kind:start:end (code points, end exclusive) by start.

    Null and empty texts hold none. Matches of one kind never overlap; those
    of different kinds may.
    """
    queries = {kind: trigram_query(rule[0]) for kind, rule in RULES.items()}
    indexed = {kind: query for kind, query in queries.items() if query}
    kinds = candidate_documents(docs, indexed).select(F.col("doc_id").alias("_doc_id"), "kinds")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(kinds, F.col("doc_id") == F.col("_doc_id"), "left")
    none = F.expr("cast(array() AS array<struct<start:int,ord:int,end:int,kind:string>>)")
    found = texts.select("doc_id", *[
        (F.when(F.array_contains("kinds", kind), _spans(kind)).otherwise(none) if kind in indexed else _spans(kind)).alias(kind)
        for kind in RULES])
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(F.concat(*BASE_KINDS)), 256).alias("base_sha256"), _listed(F.concat(*RULES)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(documents(spark, data_dir))
