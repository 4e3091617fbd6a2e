"""Documents whose word-shingle sets are nearly equal, by Jaccard similarity.

The global order of shingle hashes is cut into fragments (vertical
partitions). Two sets that are similar enough differ in fewer shingles than
there are fragments, so at least one fragment of theirs is identical: equal
fragments are the candidates, whatever shingles are frequent. Neighbouring
fragments form regions: in at least one region, two similar sets differ in no
more than its share of shingles, which small sketches of the region tell, and so
agree in several fragments. Each set can leave out all but one of that many, those
that most documents have: the common passages of a corpus make few candidates.
Candidates are verified by counting the overlap in each fragment separately and
summing the counts per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.llm.common import documents, pick_documents, sent_if_small
from accessatlas.llm.components import connected_components
from accessatlas.llm.text_hash import mix, shingle_set
from accessatlas.sources.store import discard, materialize

CLASS_RATIO = 1.5
OVERLAP_FRAGMENTS = 4
SKETCH_BITS = 512
#: Most fragments in a region, few enough for its sketch to tell sets apart.
REGION_FRAGMENTS = 128
#: Fragments beyond those that must be there, as a share of the shingles that may differ.
#: Each lets a set leave out one more common fragment.
SPARE_SHARE = 0.15
#: Documents whose profiles a task holds at a time.
PROFILED_ROWS = 250


@lru_cache(maxsize=4096)
def _class_of(n: int, similarity: float) -> int:
    return int(math.log(n) / math.log(max(CLASS_RATIO, 1 / similarity)) + 1e-9)


@lru_cache(maxsize=1024)
def _fragment_cuts(size_class: int, similarity: float) -> tuple[int, np.ndarray]:
    """Most shingles in which two similar sets of this size class can differ,
    and the cuts of the hash range into more fragments than that."""
    largest = math.ceil(max(CLASS_RATIO, 1 / similarity) ** (size_class + 1) + 1e-6)
    differ = math.floor(2 * largest * (1 - similarity) / (1 + similarity) + 1e-9)
    count = differ + 1 + math.ceil(differ * SPARE_SHARE)
    cuts = np.array([(k << 64) // count for k in range(1, count)], np.uint64)
    return differ, cuts


def fragment_regions(shingles: np.ndarray, similarity: float) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """Regions of one set: most shingles in which a similar set differs there,
    number of fragments to spare, sketch, hashes of the fragments.

    They are given for the set's own size class and for the next one where a
    similar set can be that large. In one region at least, two similar sets agree
    in (fragments - differences) fragments. All but one of that many can be spared
    if every set spares the last ones in the same order. Empty fragments are the
    last, by their place, and are left out here; the rest are still to be spared.
    """
    n = len(shingles)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    out = []
    for size_class in range(_class_of(n, similarity), _class_of(math.floor(n / similarity + 1e-9), similarity) + 1):
        differ, cuts = _fragment_cuts(size_class, similarity)
        count = len(cuts) + 1
        edges = np.concatenate([[0], np.searchsorted(shingles, cuts), [n]])
        place = np.arange(count, dtype=np.uint64) + np.uint64(size_class << 40)
        signature = mix(mix(place) + sums[edges[1:]] - sums[edges[:-1]])
        kept = edges[1:] > edges[:-1]
        regions = math.ceil(count / REGION_FRAGMENTS)
        for k in range(regions):
            lo, hi = k * count // regions, (k + 1) * count // regions
            differ_here = differ * (hi - lo) // count
            spare, empty = hi - lo - differ_here - 1, lo + np.flatnonzero(~kept[lo:hi])
            kept[empty[spare:]] = True
            out.append((differ_here, max(spare - len(empty), 0), parity_sketch(shingles[edges[lo] : edges[hi]]),
                        signature[lo:hi][kept[lo:hi]]))
    return out


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of hashes end in i: two sets differ
    in at least as many shingles as their sketches differ in bits."""
    odd = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(size: int, similarity: float):
    """One row per region of a document; one without shingles has one empty region."""
    nothing = [(0, 0, parity_sketch(np.empty(0, np.uint64)), np.empty(0, np.uint64))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at in range(0, len(ids), PROFILED_ROWS):
                rows = []
                for doc_id, text in zip(ids[at : at + PROFILED_ROWS], batch.column(1)[at : at + PROFILED_ROWS]):
                    s = shingle_set(text.as_py(), size)
                    set_hash = int(mix(s).sum().astype(np.int64))
                    regions = fragment_regions(s, similarity) if len(s) else nothing
                    rows += [(doc_id, len(s), set_hash, k, differ, spare, sketch, signatures.view(np.int64))
                             for k, (differ, spare, sketch, signatures) in enumerate(regions)]
                doc_ids, n_shingles, set_hashes, numbers, differ, spare, sketches, signatures = zip(*rows)
                yield pa.record_batch({
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "n_shingles": pa.array(n_shingles, pa.int64()),
                    "set_hash": pa.array(set_hashes, pa.int64()),
                    "region": pa.array(numbers, pa.int32()),
                    "differ": pa.array(differ, pa.int32()),
                    "spare": pa.array(spare, pa.int32()),
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                    "signatures": pa.array(signatures, pa.list_(pa.int64())),
                })
    return run


def _fragments(size: int):
    cuts = np.array([(k << 64) // OVERLAP_FRAGMENTS for k in range(1, OVERLAP_FRAGMENTS)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                parts = np.split(s := shingle_set(text.as_py(), size), np.searchsorted(s, cuts))
                yield pa.record_batch({
                    "doc": pa.array([doc_id.as_py()] * len(parts), pa.int64()),
                    "fragment": pa.array(range(len(parts)), pa.int32()),
                    "grams": pa.array([p.view(np.int64) for p in parts], pa.list_(pa.int64())),
                })
    return run


def _similar(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, n_a, n_b) that are similar enough: overlaps are counted
    per fragment and summed per pair."""
    left = fragments.select(F.col("doc").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = fragments.select(F.col("doc").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    return (pairs.join(left, "a").join(right, ["b", "fragment"])
            .groupBy("a", "b", "n_a", "n_b")
            .agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("common"))
            .where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))
            .select("a", "b"))


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Exact bounds on a pair with an equal fragment: its sizes are close, and
    so are the sketches of the region, in one region at least."""
    n_x, n_y = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    bits = sum((F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i]))
                for i in range(SKETCH_BITS // 64)), F.lit(0))
    return ((100 * F.least(n_x, n_y) >= percent * F.greatest(n_x, n_y)) & (bits <= F.col(f"{x}.differ"))
            & (bits * (100 + percent) <= (100 - percent) * (n_x + n_y)))


def _pairs(joined: DataFrame) -> DataFrame:
    a, b = F.struct("x.doc", "x.n_shingles"), F.struct("y.doc", "y.n_shingles")
    return (joined.select(F.least(a, b).alias("p"), F.greatest(a, b).alias("q"))
            .select(F.col("p.doc").alias("a"), F.col("q.doc").alias("b"),
                    F.col("p.n_shingles").alias("n_a"), F.col("q.n_shingles").alias("n_b")).distinct())


def shared_fragments(originals: DataFrame) -> DataFrame:
    """The regions of ``originals`` once per fragment that another document has too,
    without the fragments that can be spared: of each region, the most frequent ones."""
    # Counting and joining read one shuffle, as both use all of its columns and rows.
    signatures = originals.select("doc", "region", F.explode("signatures").alias("signature")).repartition("signature")
    shared = (signatures.where("signature is not null").groupBy("signature")
              .agg(F.min("doc").alias("least"), F.max("doc").alias("most"), F.max("region").alias("region"),
                   F.count("*").alias("frequency"))
              .where("least < most and region >= 0").select("signature", "frequency"))
    regions = originals.drop("signatures").dropDuplicates(["doc", "region"])
    found = (signatures.join(shared, "signature").groupBy("doc", "region")
             .agg(F.sort_array(F.collect_set(F.struct("frequency", "signature"))).alias("found")))
    rare = F.expr("slice(found, 1, greatest(size(found) - spare, 0)).signature")
    return found.join(regions, ["doc", "region"]).withColumn("signature", F.explode(rare))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` per cent; component_id is
    the least doc_id reachable by links. Texts that are null or hold no word
    have no shingle and no link. Repeated rows of a doc_id count once.

    Equal sets are merged first. In each set of equal fragments, all documents
    are then compared with one leader, and only those that are still in
    different components with each other, so a large group of near copies costs
    about as many comparisons as it has members.
    """
    docs = docs.select("doc_id", "text")
    profiles = materialize(docs.mapInArrow(
        _profiles(size, percent / 100),
        "doc_id long, n_shingles long, set_hash long, region int, differ int, spare int, sketch array<long>, "
        "signatures array<long>"))
    same_set = ["n_shingles", "set_hash", "sketch"]
    first = profiles.where("region = 0").select("doc_id", *same_set)
    whole = first.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("doc"))
    members = materialize(first.join(whole, same_set, "left")
                          .select("doc_id", F.coalesce("doc", "doc_id").alias("doc"), "n_shingles"))

    copies = members.where("doc_id <> doc").select("doc_id").distinct()
    originals = (profiles.where("doc_id is not null and region is not null")
                 .join(sent_if_small(copies), "doc_id", "left_anti").withColumnRenamed("doc_id", "doc"))
    member = ["doc", "n_shingles", "differ", "sketch"]
    sharing = materialize(shared_fragments(originals).select("signature", *member))
    discard(profiles)
    # Most equal fragments are chance finds: keep documents with a likely partner.
    likely = materialize(sharing.alias("x").join(
        sharing.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.doc") != F.col("y.doc"))
        & _may_be_similar("x", "y", percent), "left_semi"))
    discard(sharing)

    wanted = materialize(likely.select(F.col("doc").alias("doc_id")).distinct())
    fragments = materialize(pick_documents(docs, wanted).dropDuplicates(["doc_id"])
                            .mapInArrow(_fragments(size), "doc long, fragment int, grams array<long>"))

    # In a group of near copies, the original shares more fragments than any copy
    # does: as the leader, it is similar to most of them.
    shared_by = likely.groupBy("signature").agg(F.count("*").alias("shared_by"))
    central = likely.join(shared_by, "signature").groupBy("doc").agg(F.sum("shared_by").alias("central"))
    candidates = materialize(likely.join(central, "doc"))
    discard(likely)
    leaders = candidates.groupBy("signature").agg(F.max(F.struct("central", *member)).alias("leader")).select(
        "signature", *[F.col(f"leader.{c}") for c in member])
    by_leader = candidates.alias("x").join(leaders.alias("y"), (F.col("x.signature") == F.col("y.signature"))
                                           & (F.col("x.doc") != F.col("y.doc")) & _may_be_similar("x", "y", percent))
    links = materialize(_similar(_pairs(by_leader), fragments, percent))
    groups = connected_components(links)

    placed_rows = materialize(candidates.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                              .withColumn("component", F.coalesce("component", "doc")))
    apart = placed_rows.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    placed = placed_rows.join(apart.where("least < most").select("signature"), "signature")
    across = placed.alias("x").join(placed.alias("y"), (F.col("x.signature") == F.col("y.signature"))
                                    & (F.col("x.doc") < F.col("y.doc")) & (F.col("x.component") != F.col("y.component"))
                                    & _may_be_similar("x", "y", percent))
    more = materialize(_similar(_pairs(across), fragments, percent))
    discard(fragments, candidates, placed_rows)
    if not more.isEmpty():
        groups = connected_components(groups.where("node <> component").select("node", "component").union(more))
    return (members.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"),
                                   F.min(F.coalesce("component", "doc")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are linked to one of a lesser doc_id
    and are not the least of their group. Documents without words all stay."""
    extra = near_duplicate_groups(docs, size, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents whose sets of 3-word shingles are at least 90 % alike."""
    return near_duplicate_groups(documents(spark, data_dir), size=3, percent=90)
