"""Phrases whose words stand together more often than chance explains.

Phrases are counted exactly in counting quotient filters. The numbers of a
phrase's words are packed into one key, which an invertible step splits into a
quotient and a remainder. A filter keeps its entries in order: the quotients as
steps from one to the next, the full remainders, and the counters. So no two
phrases share an entry, and an entry takes a few bytes. Each block of texts
gives one filter per range of quotients; filters of a range are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessatlas.llm.common import documents
from accessatlas.llm.packed_numbers import pack, unpack
from accessatlas.llm.text_hash import mix
from accessatlas.llm.text_words import byte_set, text_blocks, words_of
from accessatlas.sources.store import materialize

PIECE_ENDS = byte_set((10, 13), (33, 33), (44, 44), (46, 46), (58, 59), (63, 63))
SEPARATORS = PIECE_ENDS | byte_set((9, 9), (32, 32))
#: Words of blocks that are counted together, and phrases that one merge of filters holds, about.
COUNTED_WORDS = 1_000_000
MERGED_ENTRIES = 4_000_000

BLOCKS = ("block long, langs array<string>, sizes array<long>, known long, hashes binary, counts binary, lang_of binary, "
          "words string, places binary")
PARTS = "range long, block long, langs array<string>, hashes binary, counts binary, lang_of binary, words string"
NUMBERED = "range long, block long, ids binary, found array<struct<id: long, lang: string, word: string, f: long>>"


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of texts: its distinct words by hash, with their counts,
    and all of its words as places in that list from 1, with 0 between pieces."""
    block = TaskContext.get().partitionId() << 32
    for batch in text_blocks(batches):
        words = words_of(batch.column("text"), SEPARATORS)
        langs = batch.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        salt = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names], np.uint64)
        lang = langs.indices.to_numpy(zero_copy_only=False)[words.texts]
        hashes, first, place, counts = np.unique(mix(words.hashes + salt[lang]), return_index=True, return_inverse=True,
                                                 return_counts=True)
        ends = np.cumsum(PIECE_ENDS[words.chars], dtype=np.int32)
        apart = (np.diff(words.texts) > 0) | (np.diff(ends[words.starts]) > 0)
        chars = words.chars.tobytes()
        texts = b"\n".join([chars[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())])
        yield pa.record_batch({
            "block": pa.array([block], pa.int64()),
            "langs": pa.array([names], pa.list_(pa.string())),
            "sizes": pa.array([np.bincount(lang, minlength=len(names))], pa.list_(pa.int64())),
            "known": pa.array([len(hashes)], pa.int64()),
            "hashes": pa.array([pack(np.diff(hashes, prepend=np.uint64(0)))], pa.binary()),
            "counts": pa.array([pack(counts)], pa.binary()),
            "lang_of": pa.array([pack(lang[first])], pa.binary()),
            "words": pa.array([texts], pa.string()),
            "places": pa.array([pack(np.insert(place + 1, np.flatnonzero(apart) + 1, 0))], pa.binary())})
        block += 1


def _cuts(bits: int, ranges: int) -> np.ndarray:
    return np.array([(k << bits) // ranges for k in range(1, ranges)], np.uint64)


def _parts(ranges: int):
    """The words of each block, one row per range of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["known"]:
                    hashes, words = np.cumsum(unpack(row["hashes"]), dtype=np.uint64), row["words"].split("\n")
                    edges = [0, *np.searchsorted(hashes, _cuts(64, ranges)).tolist(), len(hashes)]
                    cut = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                    counts, lang_of = unpack(row["counts"]), unpack(row["lang_of"])
                    yield pa.record_batch({
                        "range": pa.array([k for k, _, _ in cut], pa.int64()),
                        "block": pa.array([row["block"]] * len(cut), pa.int64()),
                        "langs": pa.array([row["langs"]] * len(cut), pa.list_(pa.string())),
                        "hashes": pa.array([pack(np.diff(hashes[a:b], prepend=np.uint64(0))) for _, a, b in cut], pa.binary()),
                        "counts": pa.array([pack(counts[a:b]) for _, a, b in cut], pa.binary()),
                        "lang_of": pa.array([pack(lang_of[a:b]) for _, a, b in cut], pa.binary()),
                        "words": pa.array(["\n".join(words[a:b]) for _, a, b in cut], pa.string())})
    return run


def _numbered(ranges: int, least: int):
    """Numbers for the frequent words of one range of hashes: a row with the words,
    and one per block with the numbers of its words, 0 for rare ones."""
    def run(parts: pa.Table) -> pa.Table:
        which = parts.column("range")[0].as_py()
        lists = [np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in parts.column("hashes")]
        counts = np.concatenate([unpack(x.as_py()) for x in parts.column("counts")])
        _, first, place = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
        total = np.bincount(place, counts).astype(np.int64)
        often = np.flatnonzero(total >= least)
        ids = np.zeros(len(total), np.int64)
        ids[often] = np.arange(len(often)) * ranges + which + 1
        starts, found = np.cumsum([0, *map(len, lists)]), []
        row_of, last = np.searchsorted(starts, first[often], "right") - 1, -1
        for k in np.argsort(row_of, kind="stable"):
            if row_of[k] != last:
                last = row_of[k]
                words, lang_of = parts.column("words")[last].as_py().split("\n"), unpack(parts.column("lang_of")[last].as_py())
                langs = parts.column("langs")[last].as_py()
            at, word = first[often[k]] - starts[last], often[k]
            found.append({"id": ids[word], "lang": langs[lang_of[at]], "word": words[at], "f": total[word]})
        blocks = [pack(x) for x in np.split(ids[place], starts[1:-1])]
        return pa.Table.from_arrays([
            pa.array([which] * (len(blocks) + 1), pa.int64()), pa.array([*parts.column("block").to_pylist(), None], pa.int64()),
            pa.array([*blocks, None], pa.binary()),
            pa.array([*[None] * len(blocks), found], pa.list_(pa.struct(
                [("id", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("f", pa.int64())])))],
            ["range", "block", "ids", "found"])
    return run


def _tally(quotients: np.ndarray, rests: np.ndarray, counts: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """Entries in order of quotient and remainder, those of equal phrases added up."""
    if 3 * bits <= 64:
        order = np.argsort((quotients << np.uint64(2 * bits)) | rests)
    else:
        order = np.lexsort((rests, quotients))
    quotients, rests = quotients[order], rests[order]
    first = np.ones(len(order), bool)
    first[1:] = (quotients[1:] != quotients[:-1]) | (rests[1:] != rests[:-1])
    at = np.flatnonzero(first)
    return quotients[at], rests[at], np.add.reduceat(counts[order], at) if len(at) else counts


def _turn(first: np.ndarray, rests: np.ndarray, bits: int) -> np.ndarray:
    """The step between first word and quotient: its own inverse for a given remainder."""
    return first ^ (mix(rests) & np.uint64((1 << bits) - 1))


def _filters(bits: int, ranges: int):
    """Filters of each block: one per range of quotients."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, ids in zip(batch.column("places"), batch.column("ids")):
                table = np.concatenate([np.zeros(1, np.uint64), *[unpack(x["ids"]) for x in ids.as_py()]])
                words = np.concatenate([table[unpack(places.as_py())], np.zeros(2, np.uint64)])
                a, b, c = words[:-2], words[1:-1], words[2:]
                pairs = (a > 0) & (b > 0)
                triples = pairs & (c > 0)
                rests = np.concatenate([b[pairs] << np.uint64(bits), b[triples] << np.uint64(bits) | c[triples]])
                quotients = _turn(np.concatenate([a[pairs], a[triples]]), rests, bits)
                quotients, rests, counts = _tally(quotients, rests, np.ones(len(rests), np.int64), bits)
                cuts = np.searchsorted(quotients, _cuts(bits, ranges))
                parts = [(k, q, r, n) for k, (q, r, n) in enumerate(zip(
                    np.split(quotients, cuts), np.split(rests, cuts), np.split(counts, cuts))) if len(q)]
                yield pa.record_batch({
                    "range": pa.array([k for k, *_ in parts], pa.int64()),
                    "steps": pa.array([pack(np.diff(q, prepend=np.uint64(0))) for _, q, _, _ in parts], pa.binary()),
                    "rests": pa.array([pack(r) for _, _, r, _ in parts], pa.binary()),
                    "counts": pa.array([pack(n) for *_, n in parts], pa.binary())})
    return run


def _merged(bits: int, least: int):
    """Phrases of one range that occur often enough in all blocks together."""
    def run(filters: pa.Table) -> pa.Table:
        quotients = np.concatenate([np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in filters.column("steps")])
        rests, counts = (np.concatenate([unpack(x.as_py()) for x in filters.column(c)]) for c in ("rests", "counts"))
        quotients, rests, counts = _tally(quotients, rests, counts.astype(np.int64), bits)
        often = counts >= least
        quotients, rests = quotients[often], rests[often]
        return pa.table({
            "a": _turn(quotients, rests, bits).astype(np.int64),
            "b": (rests >> np.uint64(bits)).astype(np.int64),
            "c": (rests & np.uint64((1 << bits) - 1)).astype(np.int64),
            "f": counts[often]})
    return run


def _score(f: str, left: str, right: str) -> str:
    f, left, right = (f"cast({x} as decimal(15, 0))" for x in (f, left, right))
    return f"cast(1000000 as decimal(7, 0)) * {f} * {f} div ({left} * {right})"


def frequent_phrases(docs: DataFrame, least: int = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts over all texts: words per language (lang, n), frequent
    words (lang, word, f, id) and frequent phrases of two or three words
    (a, b, c: word ids, c is 0 for two words; f)."""
    blocks = materialize(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
                         .mapInArrow(_word_blocks, BLOCKS))
    sizes = (blocks.select(F.explode(F.arrays_zip("langs", "sizes")).alias("x"))
             .groupBy(F.col("x.langs").alias("lang")).agg(F.sum("x.sizes").alias("n")))
    ranges = -(-(blocks.agg(F.sum("known")).first()[0] or 0) // COUNTED_WORDS) or 1
    numbered = materialize(blocks.drop("sizes", "places").mapInArrow(_parts(ranges), PARTS)
                           .groupBy("range").applyInArrow(_numbered(ranges, least), NUMBERED))
    words = numbered.where("block is null").select(F.inline("found"))
    bits = max(1, (words.agg(F.max("id")).first()[0] or 0).bit_length())
    ids = (numbered.where("block is not null").groupBy("block")
           .agg(F.sort_array(F.collect_list(F.struct("range", "ids"))).alias("ids")))
    ranges = -(-2 * (sizes.agg(F.sum("n")).first()[0] or 0) // MERGED_ENTRIES) or 1
    phrases = (blocks.select("block", "places").join(ids, "block").select("places", "ids")
               .mapInArrow(_filters(bits, ranges), "range long, steps binary, rests binary, counts binary")
               .groupBy("range").applyInArrow(_merged(bits, least), "a long, b long, c long, f long"))
    return sizes, words, materialize(phrases)


def collocations(docs: DataFrame, least: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have two or three words, lie within a piece (texts are cut at
    ``.,;:!?`` and line ends) and occur at least ``least`` times. The score of a
    cut into two parts is 1,000,000 a² / (l r), rounded down, for a, l and r
    occurrences of phrase and parts; the lowest cut counts. A pair of words is
    left out where ``absorbed_percent`` of its occurrences lie in one phrase of
    three. Texts without a language count as ``und``; null texts have no words.
    Repeated rows count each time.
    """
    sizes, words, phrases = frequent_phrases(docs, least)
    pairs, triples = phrases.where("c = 0"), phrases.where("c > 0")
    inside = (triples.select("a", "b", "f").union(triples.select("b", "c", "f"))
              .groupBy("a", "b").agg(F.max("f").alias("longer")))
    pairs = (pairs.join(inside, ["a", "b"], "left")
             .where(F.expr(f"longer is null or 100 * longer < {absorbed_percent} * f")).select("a", "b", "c", "f"))
    known = phrases.where("c = 0")
    parts = (triples.join(known.select("a", "b", F.col("f").alias("ab")), ["a", "b"])
             .join(known.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("f").alias("bc")), ["b", "c"]))
    rows = pairs.withColumns({"ab": F.lit(None).cast("long"), "bc": F.lit(None).cast("long")}).unionByName(parts)
    for x in "abc":
        named = words.select(F.col("id").alias(x), F.col("word").alias(f"word_{x}"), F.col("f").alias(f"f_{x}"),
                             *(["lang"] if x == "a" else []))
        rows = rows.join(named, x, "left")
    rows = rows.withColumn("rest", F.expr("if(c = 0, f_b, bc)"))
    cuts = [F.struct(F.expr(_score("f", left, right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"),
                     F.col(right).alias("r")) for k, left, right in ((1, "f_a", "rest"), (2, "ab", "f_c"))]
    rows = rows.select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("f").alias("a"),
                       F.least(cuts[0], F.when(F.col("c") > 0, cuts[1])).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(sizes, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"),
                    "n", F.col("cut.score").alias("score")))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents table."""
    return collocations(documents(spark, data_dir))
