"""Lines that repeat an earlier line of the corpus, exactly or nearly.

Near repeats are found by an edit-distance join. A line is cut into one more
segment than edits are allowed, so a near repeat holds at least one segment
unchanged, at a place that the lengths bound. Lines that share such a segment
are verified with a banded, bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.llm.common import documents, pick_documents
from accessatlas.llm.text_hash import SubstringHashes, code_points, mix
from accessatlas.sources.store import materialize

MAX_EDITS = 2
#: Least length of lines that are compared for near repeats.
MIN_CHARS = 20
#: Exact repeats that are cut from texts: those of 20 characters, or with 5 in a row
#: of a script without spaces between words, where that is a phrase.
CUT_LINES = r"^.{20}|[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]{5}"
#: Documents that keep a lesser share of their characters are copies with small changes.
LEAST_OWN_SHARE = 0.2
CHUNK_CHARS = 250_000


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[str]]]:
    """doc_ids and texts of a batch in runs of bounded size."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        ids.append(doc_id)
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size > CHUNK_CHARS:
            yield np.array(ids, np.int64), texts
            ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts


class Lines:
    """The lines of several texts that are not blank, without white space at their ends."""

    def __init__(self, texts: list[str]) -> None:
        chars = code_points("\n".join(texts) + "\n")
        ends = np.flatnonzero(chars == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        count = np.array([t.count("\n") + 1 for t in texts])
        self.text = np.repeat(np.arange(len(texts)), count)
        self.number = np.arange(len(starts)) - np.repeat(np.cumsum(count) - count, count)
        solid = np.flatnonzero((chars > 32) & (chars != 160))
        after, before = np.append(solid, len(chars)), np.concatenate([[-1], solid])
        starts, ends = (np.minimum(after[np.searchsorted(solid, starts)], ends),
                        before[np.searchsorted(solid, ends)] + 1)
        kept = ends > starts
        self.text, self.number = self.text[kept], self.number[kept]
        self.starts, self.ends = starts[kept], ends[kept]
        # Parities of hashed character pairs: an edit changes at most four of them.
        pairs = np.left_shift(np.uint64(1), mix(chars[:-1].astype(np.uint64) << np.uint64(32) | chars[1:]) & np.uint64(63))
        parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(pairs)])
        self.sketch = parity[np.maximum(self.ends - 1, self.starts)] ^ parity[self.starts]
        self.hashes = SubstringHashes(chars)
        self.line = self.hashes.of(self.starts, self.ends)


def segment_keys(lines: Lines, chosen: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each chosen line's own segments, and of the substrings at which it
    can hold a segment of a line up to ``edits`` shorter; one row per line."""
    starts, length = lines.starts[chosen], (lines.ends - lines.starts)[chosen]
    parts, own, probes = edits + 1, [], []
    for shorter in range(edits + 1):
        other = length - shorter
        for i in range(parts):
            size = other // parts + (i >= parts - other % parts)
            place = i * (other // parts) + np.maximum(0, i - (parts - other % parts))
            tag = mix((other * parts + i).astype(np.uint64))
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                start = np.clip(place + shift, 0, length - size)
                at = starts + start
                probes.append(mix(lines.hashes.of(at, at + size) + tag))
                if shorter == 0 and shift == 0:
                    own.append(probes[-1])
    return np.stack(own, 1), np.stack(probes, 1)


def within_edits(pairs: list[tuple[str, str]], edits: int) -> np.ndarray:
    """Whether each pair is at most ``edits`` insertions, deletions or
    replacements apart. One bit per diagonal of the band around the main one
    holds the differences of a column of the distance table; all pairs advance
    together."""
    short, long = zip(*([code_points(x) for x in sorted(p, key=len)] for p in pairs))
    m, n = np.array([len(x) for x in long]), np.array([len(x) for x in short])
    width = 2 * edits + 1
    rows = np.full((len(pairs), int(m.max(initial=0)) + 2 * edits + 1), 0xFFFFFFFF, np.uint32)
    columns = np.full((len(pairs), int(n.max(initial=0))), 0xFFFFFFFE, np.uint32)
    for k, (x, y) in enumerate(zip(long, short)):
        rows[k, edits : edits + len(x)] = x
        columns[k, : len(y)] = y
    bits, full = 1 << np.arange(width), (1 << width) - 1
    falls = np.full(len(pairs), (1 << (edits + 1)) - 1)
    rises = full ^ falls
    distance = m - n
    final = np.minimum(distance, edits) + edits
    for j in range(columns.shape[1]):
        equal = (rows[:, j : j + width] == columns[:, j : j + 1]) @ bits
        rises, falls = rises >> 1 | 1 << (width - 1), falls >> 1
        same = ((((equal & rises) + rises) ^ rises) | equal | falls) & full
        up, down = (falls | ~(same | rises)) & full, same & rises
        up, down = (up << 1 | 1) & full, down << 1 & full
        rises, falls = (down | ~(same | up)) & full, up & same
        distance = distance + ((j < n) & ~(same >> final & 1).astype(bool))
    return distance <= edits


def _lists(rows: np.ndarray, filled: np.ndarray) -> pa.Array:
    """One list per line: the next of ``rows`` where it is filled, or nothing."""
    offsets = np.concatenate([[0], np.cumsum(filled * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, rows.ravel().view(np.int64))


def _occurrences(edits: int, min_chars: int):
    """Every line with its hash; where a task first meets one that is long enough, also its keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in batches:
            for ids, texts in _chunks(batch):
                lines = Lines(texts)
                new = np.zeros(len(lines.line), bool)
                new[np.unique(lines.line, return_index=True)[1]] = True
                new &= (lines.ends - lines.starts >= min_chars) & ~np.isin(lines.line, seen)
                seen = np.union1d(seen, lines.line[new])
                own, probes = segment_keys(lines, new, edits)
                yield pa.record_batch({"doc_id": ids[lines.text], "line_no": lines.number.astype(np.int32),
                                       "line": lines.line.view(np.int64), "sketch": lines.sketch.view(np.int64),
                                       "own": _lists(own, new), "probes": _lists(probes, new)})
    return run


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
            lines = text.as_py().split("\n")
            yield pa.record_batch({"line": pa.array([w["line"] for w in wanted], pa.int64()),
                                   "content": [lines[w["line_no"]].strip() for w in wanted]})


def _verify(edits: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.iloc[np.argsort(frame["text_a"].map(len), kind="stable")]
            for at in range(0, len(frame), 256):
                part = frame.iloc[at : at + 256]
                yield part.loc[within_edits(list(zip(part["text_a"], part["text_b"])), edits), ["a", "b"]]
    return run


def similar_lines(docs: DataFrame, found: DataFrame, first: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Pairs (a, b) of hashes of different lines within ``edits`` of each other.
    ``found`` has the lines with their keys, ``first`` the first doc_id and
    line_no of each line hash."""
    own = found.select(F.explode("own").alias("key"), F.col("line").alias("a"), F.col("sketch").alias("sketch_a"))
    probes = found.select(F.explode("probes").alias("key"), F.col("line").alias("b"), F.col("sketch").alias("sketch_b"))
    near = F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= 4 * edits
    pairs = materialize(own.join(probes, "key").where((F.col("a") != F.col("b")) & near)
                        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    lines = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    wanted = materialize(first.join(lines, "line").groupBy("doc_id")
                         .agg(F.collect_list(F.struct("line", "line_no")).alias("wanted")))
    texts = materialize(pick_documents(docs.select("doc_id", "text"), wanted).select("text", "wanted")
                        .mapInArrow(_line_texts, "line long, content string"))
    return (pairs.join(texts.select(F.col("line").alias("a"), F.col("content").alias("text_a")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("content").alias("text_b")), "b")
            .mapInPandas(_verify(edits), "a long, b long"))


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every line that repeats an earlier one: doc_id, line_no (from 0), and
    first_doc_id, where an equal or nearly equal line stands before it.

    The order is that of doc_id and line. Lines of fewer than ``min_chars``
    characters repeat only equal ones; blank lines and null texts, nothing.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = materialize(docs.select("doc_id", "text").mapInArrow(
        _occurrences(edits, min_chars),
        "doc_id long, line_no int, line long, sketch long, own array<long>, probes array<long>"))
    place = F.struct("doc_id", "line_no")
    first = materialize(found.groupBy("line").agg(F.min(place).alias("first")))
    pairs = similar_lines(docs, found, first.select("line", "first.*"), edits)
    both = pairs.union(pairs.select("b", "a")).join(first.withColumnRenamed("first", "first_b"), F.col("b") == F.col("line"))
    earliest = both.groupBy("a").agg(F.min("first_b").alias("similar")).withColumnRenamed("a", "line")
    origin = first.join(earliest, "line", "left").select("line", F.least("first", "similar").alias("origin"))
    return (found.select("doc_id", "line_no", "line").join(origin, "line").where(F.col("origin") < place)
            .select("doc_id", "line_no", F.col("origin.doc_id").alias("first_doc_id")))


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without its repeated lines, n_chars set anew where it exists.

    Of the short repeats only those that match ``CUT_LINES`` are cut: a closing
    bracket or a one-word answer belongs to its text however often it occurs.
    Documents that had text and have no word left, or under a fifth of their
    characters, are dropped: what they held stands elsewhere. Documents without
    repeated lines stay as they are.
    """
    repeats = repeated_lines(docs, edits, min_chars).groupBy("doc_id").agg(F.collect_set("line_no").alias("_repeats"))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~(
        F.array_contains("_repeats", i) & F.regexp_replace(line, r"^[\s\xA0]+|[\s\xA0]+$", "").rlike(CUT_LINES))), "\n")
    joined = docs.join(repeats, "doc_id", "left").withColumn("_repeats", F.when(F.col("_repeats").isNotNull(), kept))
    own = F.col("_repeats").rlike(r"\S") & (F.length("_repeats") >= LEAST_OWN_SHARE * F.length("text"))
    joined = joined.where(F.col("_repeats").isNull() | own)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_repeats").isNull(), F.col("n_chars"))
                                   .otherwise(F.length("_repeats").cast(docs.schema["n_chars"].dataType)))
    return joined.withColumn("text", F.coalesce("_repeats", "text")).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, which of its lines repeat an earlier line and where that stands."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    repeats = repeated_lines(docs).groupBy("doc_id").agg(
        F.count("*").alias("n_repeated"), F.sort_array(F.collect_list("line_no")).alias("repeated_lines"),
        F.sort_array(F.collect_set("first_doc_id")).alias("first_doc_ids"))
    return docs.select("doc_id").join(repeats, "doc_id", "left").fillna(0, "n_repeated")
