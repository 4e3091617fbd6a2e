"""Benchmark passages in training texts, through a positional inverted index.

The index has one row per block of texts: for each term the places where it
stands. A query's terms are looked up from the rarest on; the place lists,
each shifted by the term's offset in the query, are intersected until all terms
are used. What is left are the exact places of the phrase. The same index
answers which words stand near each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessatlas.llm.common import documents
from accessatlas.llm.packed_numbers import pack, unpack
from accessatlas.llm.text_words import byte_set, text_blocks, words_of
from accessatlas.sources.store import materialize

#: Words are runs of digits, letters and characters beyond ASCII.
SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Queries that are looked up in a block at once, and places followed at once.
QUERIES_AT_ONCE = 50_000
PLACES_AT_ONCE = 2_000_000
INDEX = "block long, texts array<struct<doc_id: long, first: long, n_words: long>>, terms array<long>, counts array<long>, steps binary"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in text_blocks(batches):
        words = words_of(batch.column("text"), SEPARATORS)
        places = np.argsort(words.hashes, kind="stable")
        terms, first, counts = np.unique(words.hashes[places], return_index=True, return_counts=True)
        steps = np.diff(places, prepend=0)
        steps[first] = places[first]
        edges = np.searchsorted(words.texts, np.arange(batch.num_rows + 1))
        texts = pa.StructArray.from_arrays([batch.column("doc_id"), pa.array(edges[:-1]), pa.array(np.diff(edges))],
                                           ["doc_id", "first", "n_words"])
        yield pa.record_batch({
            "block": pa.array([block], pa.int64()),
            "texts": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts),
            "terms": pa.array([terms.view(np.int64)], pa.list_(pa.int64())),
            "counts": pa.array([counts], pa.list_(pa.int64())),
            "steps": pa.array([pack(steps)], pa.binary())})
        block += 1


def positional_index(docs: DataFrame) -> DataFrame:
    """The stored index of all texts. Null texts have no words; repeated rows
    count as texts of their own."""
    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index, INDEX))


def _windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words = words_of(batch.column("text"), SEPARATORS)
            edges = np.searchsorted(words.texts, np.arange(batch.num_rows + 1))
            terms = words.hashes.view(np.int64)
            for item, a, b in zip(batch.column("item_id").to_pylist(), edges[:-1], edges[1:]):
                if a < b:
                    rows = [terms[k : min(k + size, b)] for k in range(a, max(a + 1, b - size + 1))]
                    yield pa.record_batch({"item_id": pa.array([item] * len(rows), pa.int64()),
                                           "terms": pa.array(rows, pa.list_(pa.int64()))})
    return run


def passage_windows(items: DataFrame, size: int) -> DataFrame:
    """All runs of ``size`` words of the items (item_id, terms), each once per
    item; an item of fewer words is one window, one without words has none."""
    return (items.select(F.col("item_id").cast("long"), "text").mapInArrow(_windows(size), "item_id long, terms array<long>")
            .distinct())


class _Places:
    """The place lists of one block, as one sorted array of (term, place)."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> None:
        self.terms, self.counts = terms, np.append(counts, 0)  # the last stands for absent terms
        self.ends = np.cumsum(counts)
        total = np.cumsum(steps.astype(np.int64))
        before = np.concatenate([[0], total])[self.ends - counts]
        self.all = total - np.repeat(before, counts) + (np.repeat(np.arange(len(terms)), counts) << 40)

    def number(self, terms: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, len(self.terms))

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of each term: index into ``numbers``, and place."""
        counts = self.counts[numbers]
        owner = np.repeat(np.arange(len(numbers)), counts)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        return owner, self.all[(self.ends[numbers] - counts)[owner] + inner] & ((1 << 40) - 1)

    def next(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The first place of each term at or after the given one, or a very large number."""
        at = np.minimum(np.searchsorted(self.all, (numbers << 40) + places), len(self.all) - 1)
        found = self.all[at] - (numbers << 40)
        return np.where((found >= places) & (found < 1 << 40), found, 1 << 40)


def _follow(places: _Places, numbers: np.ndarray, sizes: np.ndarray, within: int | None) -> tuple[np.ndarray, ...]:
    """Query and stretch [start, end) of each match. ``numbers`` has a row of
    terms per query, of which the first ``sizes`` count."""
    order = np.argsort(np.where(np.arange(numbers.shape[1]) < sizes[:, None], places.counts[numbers], 1 << 40), axis=1,
                       kind="stable")
    rows = np.arange(len(numbers))
    query, start = places.of(numbers[rows, order[:, 0]])
    if within is None:
        start = start - order[query, 0]
    else:  # any stretch that ends at the latest at ``within`` words from a place of the rarest term
        query, start = np.repeat(query, within), (start[:, None] - np.arange(within)).ravel()
    end = start + (sizes[query] if within is None else within)
    query, start, end = (x[start >= 0] for x in (query, start, end))
    for k in range(1, numbers.shape[1]):
        offset = order[query, k]
        wanted = start + offset if within is None else start
        found = places.next(numbers[query, offset], wanted)
        kept = (k >= sizes[query]) | (found == wanted if within is None else found < end)
        query, start, end = query[kept], start[kept], end[kept]
    return query, start, end


def _lookup(within: int | None):
    """Matches of the queries that are listed beside each block, joined where
    those of one item overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, texts, terms, counts, steps, queries = (batch.column(c)[row] for c in
                                                               ("block", "texts", "terms", "counts", "steps", "queries"))
                places = _Places(terms.values.to_numpy().view(np.uint64), counts.values.to_numpy(), unpack(steps.as_py()))
                first = texts.values.field("first").to_numpy()
                last = first + texts.values.field("n_words").to_numpy()
                items, lists = queries.values.field("item"), queries.values.field("terms")
                sizes = lists.value_lengths().to_numpy().astype(np.int64)
                numbers = np.full((len(sizes), int(sizes.max())), len(terms.values))
                numbers[np.arange(numbers.shape[1]) < sizes[:, None]] = places.number(lists.flatten().to_numpy().view(np.uint64))
                known = (places.counts[numbers] > 0).sum(axis=1) == sizes
                items, numbers, sizes = items.to_numpy()[known], numbers[known], sizes[known]
                rarest = np.where(np.arange(numbers.shape[1]) < sizes[:, None], places.counts[numbers], 1 << 40).min(axis=1)
                parts = np.cumsum(rarest * (within or 1)) // PLACES_AT_ONCE
                for part in np.unique(parts):
                    own = np.flatnonzero(parts == part)
                    query, start, end = _follow(places, numbers[own], sizes[own], within)
                    text = np.searchsorted(first, start, "right") - 1
                    inside = end <= last[text]
                    item, text, start, end = items[own][query[inside]], text[inside], start[inside], end[inside]
                    order = np.lexsort((start, text, item))
                    item, text, start, end = item[order], text[order], start[order], end[order]
                    new = np.ones(len(item), bool)
                    new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (start[1:] > end[:-1])
                    at = np.flatnonzero(new)
                    ends = end[np.append(at[1:], len(end)) - 1] if len(at) else end
                    yield pa.record_batch({"block": pa.array([block.as_py()] * len(at), pa.int64()), "text": pa.array(text[at]),
                                           "item": pa.array(item[at]), "start": pa.array(start[at] - first[text[at]]),
                                           "end": pa.array(ends - first[text[at]])})
    return run


def matches(index: DataFrame, queries: DataFrame, within: int | None = None) -> DataFrame:
    """Where the queries (item_id, terms) occur: block, text, item_id, start, end.

    As a phrase, all terms stand one after the other; with ``within``, they all
    stand in some order in a stretch of that many words. ``text`` is the number
    of the text in its block, start and end count its words; matches of one
    item that overlap or touch may come as one.
    """
    items = materialize(queries.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()))
    queries = materialize(queries.join(items, queries["item_id"].eqNullSafe(items["item_id"])).select("item", "terms")
                          .withColumn("query", F.monotonically_increasing_id()))
    wanted = queries.select("query", F.explode("terms").alias("term"))
    postings = materialize(
        index.select("block", F.explode(F.arrays_zip("terms", "counts")).alias("p"))
        .select("block", F.col("p.terms").alias("term"), F.col("p.counts").alias("n"))
        .join(wanted.select("term").distinct(), "term", "left_semi"))
    totals = postings.groupBy("term").agg(F.sum("n").alias("n"))
    rarest = (wanted.join(totals, "term", "left").groupBy("query")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term")).alias("rarest"))
              .where("rarest.n > 0").select("query", F.col("rarest.term").alias("term")))
    groups = -(-queries.count() // QUERIES_AT_ONCE) or 1
    asked = (rarest.join(postings, "term").join(queries, "query")
             .groupBy("block", F.pmod("query", F.lit(groups)).alias("group"))
             .agg(F.collect_list(F.struct("item", "terms")).alias("queries")))
    found = index.join(asked, "block").select("block", "texts", "terms", "counts", "steps", "queries").mapInArrow(
        _lookup(within), "block long, text long, item long, start long, end long")
    return found.join(items, "item").select("block", "text", "item_id", "start", "end")


def contaminated_documents(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """One row per text: doc_id, n_words, n_hit, item_ids.

    ``n_hit`` counts the words inside any occurrence of ``size`` consecutive
    words of an item (or of all its words, if fewer); ``item_ids`` lists the
    items, as text in ascending order. An item without an id hits words but is
    not listed. Terms are compared by 64-bit hashes, all of a window together.
    """
    index = positional_index(docs)
    found = materialize(matches(index, passage_windows(items, size)))
    before = Window.partitionBy("block", "text").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hits = (found.select("block", "text", "start", "end").distinct()
            .withColumn("seen", F.greatest("start", F.max("end").over(before)))
            .groupBy("block", "text").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.col("seen"))).alias("n_hit")))
    named = found.groupBy("block", "text").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    texts = index.select("block", F.posexplode("texts").alias("text", "t"))
    return (texts.join(hits.join(named, ["block", "text"]), ["block", "text"], "left")
            .select("t.doc_id", "t.n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark table, and how much of them."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return contaminated_documents(documents(spark, data_dir), items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
