"""Interleaving of sources so that every stretch follows target weights.

Documents are dealt into blocks per source. Proportionate-fair scheduling gives
the k-th block of a source the window of slots in which an ideal, infinitely
divisible mix would place it; the earliest deadline among the released blocks
goes first. While the same sources last, none is a whole block ahead of or
behind its target, however many there are and however small their weights.

The driver makes the schedule from two numbers a source, its blocks and its
weight; documents and blocks stay distributed.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from accessatlas.llm.common import documents, sent_if_small
from accessatlas.sources.store import materialize

BLOCK_CHARS = 100_000
BUCKET_ROWS = 50_000
#: Slots of one source that are sent to the executors as one row.
ROUND_SLOTS = 200
WEIGHT_EXPONENT = 0.7


def schedule(counts: list[int], weights: list[float]) -> np.ndarray:
    """The source of each slot, for sources with so many blocks and such weights.

    Time runs so that a source of weight w should place w blocks in a unit of
    it: block k is released at k / w and due at (k + 1) / w. A slot takes 1 / W,
    with W the weight of the sources whose last block is not yet due.
    """
    whole = sum(weights)
    parts = [max(1, round(w / whole * 2**60)) for w in weights]  # whole numbers, so that W stays exact
    left, active = list(counts), sum(parts)
    waiting, ready = [(0.0, i) for i in range(len(parts))], []
    ends = sorted(((n / part, part) for n, part in zip(counts, parts)), reverse=True)
    slots, began, first = np.empty(sum(counts), np.int64), 0.0, 0.0  # W holds since this time and slot
    for slot in range(len(slots)):
        while ends and first + (ends[-1][0] - began) * active <= slot + 1:
            over, part = ends.pop()
            began, first, active = over, first + (over - began) * active, active - part
        # Released before the slot ends; the last millionth is left to rounding errors.
        end = began + (slot + 1 - 1e-6 - first) / active if active else float("inf")
        while waiting and (waiting[0][0] < end or not ready):
            _, i = heappop(waiting)
            heappush(ready, ((counts[i] - left[i] + 1) / parts[i], i))
        _, i = heappop(ready)
        slots[slot] = i
        left[i] -= 1
        if left[i]:
            heappush(waiting, ((counts[i] - left[i]) / parts[i], i))
    return slots


def _blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Number documents by source, bucket, block and place within the block.

    A large source is split over buckets of bounded size, so no task sorts all
    its rows; a block holds documents of one bucket. The other sources have one
    bucket each, so their blocks do not depend on the size of the table. A
    document stands in the block in which it starts, and takes up as many as its
    characters fill."""
    buckets = docs.groupBy(F.col("source").alias("_source")).agg(F.expr(f"count(*) div {BUCKET_ROWS} + 1").alias("buckets"))
    rows = (docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
            .join(sent_if_small(buckets), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "chars", F.pmod(F.xxhash64("doc_id"), F.col("buckets")).alias("bucket")))
    before = F.expr("sum(chars) OVER (PARTITION BY source, bucket ORDER BY doc_id, chars"
                    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - chars")
    return (rows.withColumn("before", before)
            .withColumns({"block": F.floor(F.col("before") / block_chars),
                          "last": F.floor((F.col("before") + F.greatest("chars", F.lit(1)) - 1) / block_chars)})
            .withColumn("place", F.expr("row_number() OVER (PARTITION BY source, bucket, block ORDER BY doc_id, chars)") - 1))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS,
                round_slots: int = ROUND_SLOTS) -> DataFrame:
    """Place every document: doc_id, source, slot (order of the blocks, from 0)
    and place (order within the block, from 0).

    ``weights`` has one row per source with a positive ``weight``; without it,
    a source weighs its size to the power of 0.7, which lifts small sources.
    A source without a weight has the least one given. No document is dropped
    or repeated: when a source runs out, the others share its slots. A null
    source is a source.
    """
    placed = materialize(_blocks(docs, block_chars))
    per_bucket = placed.groupBy("source", "bucket").agg((F.max("last") + 1).alias("n"))
    earlier = F.expr("sum(n) OVER (PARTITION BY source ORDER BY bucket"
                     " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n")
    bases = per_bucket.withColumn("base", earlier)
    sizes = per_bucket.groupBy("source").agg(F.sum("n").cast("long").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(WEIGHT_EXPONENT)))
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sizes = sizes.select("source", "n", F.col("weight").cast("double").alias("weight")).collect()
    least = min((r["weight"] for r in sizes if r["weight"]), default=1.0)
    order = schedule([r["n"] for r in sizes], [r["weight"] or least for r in sizes])
    by_source = np.split(np.argsort(order, kind="stable"), np.cumsum([r["n"] for r in sizes])[:-1]) if sizes else []
    rows = [(r["source"], at // round_slots, mine[at : at + round_slots].tolist())
            for r, mine in zip(sizes, by_source) for at in range(0, len(mine), round_slots)]
    slots = docs.sparkSession.createDataFrame(rows, StructType([
        StructField("_of", docs.schema["source"].dataType), StructField("part", LongType()), StructField("slots", ArrayType(LongType()))]))
    blocks = (bases.withColumn("block", F.explode(F.expr("sequence(0L, n - 1L)")))
              .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.col("block").alias("_block"),
                      (F.col("base") + F.col("block")).alias("k")))
    timed = (blocks.join(slots, F.expr(f"_source <=> _of AND k div {round_slots} = part"))
             .select("_source", "_bucket", "_block", F.expr(f"slots[cast(k % {round_slots} AS int)]").alias("slot")))
    return (placed.join(timed, F.expr("source <=> _source AND bucket = _bucket AND block = _block"))
            .select("doc_id", "source", "slot", "place"))


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """``docs`` with the rows in mixed order, from the first file to the last.
    Rows that repeat a doc_id stay together, at the place of the first."""
    order = (mix_sources(docs, weights).groupBy(F.col("doc_id").alias("_doc_id"))
             .agg(F.min(F.struct("slot", "place")).alias("_order")))
    return (docs.join(order, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).orderBy("_order")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in one training order that mixes their sources."""
    return mix_sources(documents(spark, data_dir))
