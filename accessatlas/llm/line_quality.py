"""Quality rules on repetition, within a document and across those of a host.

Lines that stand in too many different documents of one host (menus, notices,
footers) are not counted as content; a document that has too little left
without them is rejected, as are very short and very repetitive ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.llm.common import documents, sent_if_small
from accessatlas.sources.store import materialize

SPACE = r"[\x20\x09-\x0D]"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: A line is frequent from this many documents and this share of its host's documents on.
FREQUENT_DOCUMENTS = 5
FREQUENT_SHARE = 0.01
#: In so many different documents a line is frequent, however large the host.
FREQUENT_ANYWHERE = 1000
#: Least share of a document's characters that must stand outside frequent lines.
MIN_CONTENT_SHARE = 0.3

# Number of words that lie in a window of WINDOW words found twice or more.
# ``words`` are the hashes of a text's words. Repeated windows are neighbours
# once sorted by hash; each covers WINDOW words, or those up to the next one.
REPEATED_WORDS = f"""
transform(array(transform(sequence(0, size(words) - {WINDOW}),
                          i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(WINDOW))}))), windows ->
    if(size(array_distinct(windows)) = size(windows), 0L,
       transform(array(array_sort(transform(windows, (h, i) -> named_struct('h', h, 'i', i)))), sorted ->
           transform(array(array_sort(transform(
               filter(sorted, (x, k) -> x.h = get(sorted, k - 1).h OR x.h = get(sorted, k + 1).h), x -> x.i))), places ->
               aggregate(transform(places, (p, k) -> least({WINDOW}, coalesce(get(places, k + 1) - p, {WINDOW}))),
                         0L, (total, n) -> total + n))[0])[0]))[0]
"""


def repetition_counts(docs: DataFrame) -> DataFrame:
    """Each text with its counts of words, characters and repetitions (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id", "text", F.transform(words, lambda w: F.xxhash64(w)).alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, f"{SPACE}+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    return counted.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") < WINDOW, F.lit(0).cast("long")).otherwise(F.expr(REPEATED_WORDS)).alias("n_repeat_words"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"))


def content_shares(docs: DataFrame, frequent_documents: int = FREQUENT_DOCUMENTS,
                   frequent_share: float = FREQUENT_SHARE,
                   frequent_anywhere: int = FREQUENT_ANYWHERE) -> DataFrame:
    """Share of the characters outside frequent lines, and the hashes of these
    lines, for each doc_id that has such lines.

    Lines are compared by a hash, in lower case, without white space at the
    ends and with every number read as 0. Documents of equal text count as one,
    so copies do not make each other's lines frequent. The host is ``source``.
    """
    content = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    normal = F.transform(content, lambda line: F.struct(
        _line_key(line).alias("line"), F.length(line).alias("chars")))
    lines = materialize(docs.select("doc_id", "source", F.xxhash64("text").alias("text"), F.explode(normal).alias("l"))
                        .groupBy("doc_id", "source", "text", "l.line").agg(F.sum("l.chars").alias("chars")))
    hosts = (lines.select("source", "text").distinct().groupBy("source").agg(F.count("*").alias("documents"))
             .withColumnRenamed("source", "host"))
    frequent = (lines.select("source", "line", "text").distinct().groupBy("source", "line").agg(F.count("*").alias("n"))
                .where(F.col("n") >= frequent_documents)
                .join(hosts, F.expr("source <=> host")).where((F.col("n") > frequent_share * F.col("documents")) | (F.col("n") >= frequent_anywhere))
                .select("host", F.col("line").alias("frequent_line")))
    marked = lines.join(frequent, F.expr("source <=> host AND line = frequent_line"), "left")
    return (marked.groupBy("doc_id").agg(
        F.sum("chars").alias("chars"), F.sum(F.when(F.col("frequent_line").isNull(), F.col("chars")).otherwise(0)).alias("own"),
        F.collect_set("frequent_line").alias("frequent_lines"))
        .where("own < chars").select("doc_id", (F.col("own") / F.col("chars")).alias("content_share"), "frequent_lines"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` (too short or too
    repetitive by itself), ``content_share``, ``kept``, and ``content``, the text
    without its frequent lines. A null text is empty
    and fails; a null source is a host of its own."""
    shares = materialize(content_shares(docs).select(F.col("doc_id").alias("_doc_id"), "content_share", "frequent_lines"))
    rest = F.filter(F.split("text", "\n", -1), lambda line: ~F.array_contains("frequent_lines", _line_key(line)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (repetition_counts(docs).join(sent_if_small(shares), F.col("doc_id") == F.col("_doc_id"), "left")
            .withColumn("content", F.when(F.col("frequent_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
            .drop("_doc_id", "text", "frequent_lines")
            .withColumn("base_failed", failed).withColumn("content_share", F.coalesce("content_share", F.lit(1.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    return judge_documents(documents(spark, data_dir))
