"""Approximate nearest neighbours by inner product.

The vectors are dealt over shards. Each shard holds a hierarchical navigable
small-world graph as flat arrays of neighbour numbers; a query descends the
layers of every shard, and the shards' nearest are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.sources.store import materialize

SHARD_VECTORS = 16_384
QUERIES_PER_BLOCK = 4096
LINKS = 24
BUILD_BEAM = 64
SEARCH_BEAM = 160
LAYER_RATIO = 16
BATCH = 512


def _nearest_first(ids: np.ndarray, scores: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest nodes of one layer (-1 pads) for many queries in lockstep."""
    rows = np.arange(len(queries))[:, None]
    seen = np.full((len(queries), len(links)), -1, np.int32)

    def score(which: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Scores of nodes not seen before, each once per query; else -inf."""
        at = np.maximum(nodes, 0)
        fresh = (nodes >= 0) & (seen[which, at] < 0)
        place = np.broadcast_to(np.arange(nodes.shape[1], dtype=np.int32), nodes.shape)
        seen[np.broadcast_to(which, nodes.shape)[fresh], nodes[fresh]] = place[fresh]
        fresh &= seen[which, at] == place
        found = np.einsum("bnd,bd->bn", vectors[at], queries[which[:, 0]])
        return np.where(fresh, found, -np.inf)

    scores = score(rows, entries)
    ids, scores = _nearest_first(np.where(scores > -np.inf, entries, -1), scores, width)
    pad = width - ids.shape[1]
    ids, scores = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1), np.pad(scores, ((0, 0), (0, pad)), constant_values=-np.inf)
    open_ = ids >= 0
    while (busy := np.flatnonzero(open_.any(axis=1))).size:
        ranked = np.argsort(~open_[busy], axis=1, kind="stable")[:, :4]
        at = busy[:, None]
        chosen = np.where(open_[at, ranked], ids[at, ranked], -1)
        open_[at, ranked] = False
        nodes = np.where(chosen[:, :, None] >= 0, links[np.maximum(chosen, 0)], -1).reshape(len(busy), -1)
        fresh = score(at, nodes)
        all_ids, all_scores = np.hstack([ids[busy], nodes]), np.hstack([scores[busy], fresh])
        still = np.hstack([open_[busy], fresh > -np.inf])
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :width]
        scores[busy] = np.take_along_axis(all_scores, order, 1)
        ids[busy] = np.where(scores[busy] > -np.inf, np.take_along_axis(all_ids, order, 1), -1)
        open_[busy] = np.take_along_axis(still, order, 1) & (ids[busy] >= 0)
    return ids, scores


def _diverse(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Choose links among candidates (nearest first): those nearer to the node
    than to any chosen one, then the nearest others while there is room."""
    cand = vectors[np.maximum(ids, 0)]
    between = cand @ cand.transpose(0, 2, 1)
    real = ids >= 0
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        chosen[:, k] = real[:, k] & ~(chosen & (between[:, k] > scores[:, k : k + 1])).any(axis=1)
    order = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :LINKS]
    out = np.take_along_axis(ids, order, 1)
    return np.pad(out, ((0, 0), (0, LINKS - out.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, links: np.ndarray, first: int, last: int) -> None:
    """Let the neighbours of new nodes [first, last) choose links anew."""
    to = links[first:last].ravel()
    new = np.repeat(np.arange(first, last), LINKS)[to >= 0]
    to = to[to >= 0]
    nearness = np.einsum("nd,nd->n", vectors[to], vectors[new])
    order = np.lexsort((-nearness, to))
    to, new = to[order], new[order]
    nodes, starts = np.unique(to, return_index=True)
    place = np.arange(len(to)) - np.repeat(starts, np.diff(np.append(starts, len(to))))
    incoming = np.full((len(nodes), LINKS), -1, np.int64)
    near = place < LINKS
    incoming[np.searchsorted(nodes, to[near]), place[near]] = new[near]
    for at in range(0, len(nodes), BATCH):
        own = nodes[at : at + BATCH]
        ids = np.hstack([links[own], incoming[at : at + BATCH]])
        scores = np.where(ids >= 0, np.einsum("bnd,bd->bn", vectors[np.maximum(ids, 0)], vectors[own]), -np.inf)
        links[own] = _diverse(vectors, *_nearest_first(ids, scores, ids.shape[1]))


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of the layers, widest first. The vectors are in random
    order and of equal length; layer k holds the first n / 16^k of them."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LAYER_RATIO:
        sizes.append(sizes[-1] // LAYER_RATIO)
    upper: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1, np.int64)
        done = 0
        while done < size:
            last = min(size, done + min(BATCH, max(done, 4 * LAYER_RATIO)))
            batch = vectors[done:last]
            within = batch @ batch.T
            np.fill_diagonal(within, -np.inf)
            ids, scores = np.broadcast_to(np.arange(done, last), within.shape), within
            if done:
                old = beam_search(vectors, links[:done], batch, _descend(vectors, upper, batch, done), BUILD_BEAM)
                ids, scores = np.hstack([old[0], ids]), np.hstack([old[1], scores])
            ids, scores = _nearest_first(ids, scores, BUILD_BEAM)
            links[done:last] = _diverse(vectors, np.where(scores > -np.inf, ids, -1), scores)
            _link_back(vectors, links, done, last)
            done = last
        upper.insert(0, links)
    return upper


def _descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, below: int) -> np.ndarray:
    """Entry nodes with numbers under ``below`` for the next layer down."""
    entries = np.zeros((len(queries), 1), np.int64)
    for links in reversed(layers):
        entries = beam_search(vectors, links, queries, entries, 8)[0]
    return np.where(entries < below, entries, 0)


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, count: int) -> np.ndarray:
    """Numbers of about the ``count`` nearest vectors of each query (-1 pads)."""
    found = []
    for at in range(0, len(queries), BATCH):
        batch = queries[at : at + BATCH]
        ids = beam_search(vectors, layers[0], batch, _descend(vectors, layers[1:], batch, len(vectors)),
                          max(SEARCH_BEAM, count))[0][:, :count]
        for row in np.flatnonzero((ids >= 0).sum(axis=1) < min(count, len(vectors))):  # cut off from the rest
            near = np.argsort(-(vectors @ batch[row]), kind="stable")[:count]
            ids[row] = np.pad(near, (0, count - len(near)), constant_values=-1)
        found.append(ids)
    return np.vstack(found)


def _equal_length(vectors: np.ndarray) -> np.ndarray:
    """Add a coordinate that makes all vectors equally long; a query with a 0
    there keeps its inner products, and the nearest is the one with the largest."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.iloc[np.random.default_rng(7).permutation(len(rows))]
    vectors = np.stack(rows["embedding"]).astype(np.float64)
    layers = build_graph(_equal_length(vectors))
    return pd.DataFrame({
        "dims": [vectors.shape[1]], "shard": [rows["shard"].iloc[0]], "vectors": [vectors.tobytes()],
        "layers": [[x.astype(np.int32).tobytes() for x in layers]],
        "ids": [np.concatenate(rows["ids"].to_list()).astype(np.int64).tobytes()],
        "id_counts": [rows["ids"].map(len).to_numpy(np.int64).tobytes()],
    })


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, count: int) -> DataFrame:
    """One row per shard: its vectors, graph layers and ids as flat arrays.

    Equal vectors are one node with its least ``count`` + 1 ids: no other copy
    can be among the ``count`` nearest of any query. Vectors that are null,
    zero or not finite are left out. Vectors of different length are indexed apart.
    """
    rank = F.expr("row_number() OVER (PARTITION BY embedding ORDER BY vec_id)")
    nodes = (_usable(vectors).withColumn("rank", rank).where(F.col("rank") <= count + 1)
             .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    nodes = materialize(nodes)
    shards = nodes.count() // SHARD_VECTORS + 1
    dealt = nodes.select(F.size("embedding").alias("dims"), F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"),
                         "embedding", "ids")
    return materialize(dealt.groupBy("dims", "shard").applyInPandas(
        _build_shard, "dims int, shard long, vectors binary, layers array<binary>, ids binary, id_counts binary"))


def _search_shard(count: int):
    def run(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or index.empty:
            return pd.DataFrame(columns=columns)
        shard = index.iloc[0]
        vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["dims"])
        wanted = np.stack(queries["embedding"]).astype(np.float64)
        layers = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in shard["layers"]]
        found = search_graph(_equal_length(vectors), layers,
                             np.pad(wanted, ((0, 0), (0, 1))).astype(np.float32), count + 1)
        row, column = np.nonzero(found >= 0)
        node = found[row, column]
        scores = np.einsum("nd,nd->n", vectors[node], wanted[row])
        ids, counts = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["id_counts"], np.int64)
        times, first = counts[node], (np.cumsum(counts) - counts)[node]
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        out = pd.DataFrame({"query_id": np.repeat(queries["query_id"].to_numpy()[row], times),
                            "vec_id": ids[np.repeat(first, times) + place], "score": np.repeat(scores, times)})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("query_id").head(count)
    return run


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    Both tables hold vec_id and embedding; a vector is never its own neighbour.
    Returns query_id, rank (from 1), vec_id and score, ties by the lesser vec_id.
    Queries go in blocks to every shard, so a task holds one of each.
    """
    index = build_index(vectors, count)
    wanted = _usable(queries)
    blocks = wanted.count() // QUERIES_PER_BLOCK + 1
    dealt = (wanted.select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("length"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .join(index.select(F.col("dims").alias("length"), F.col("shard").alias("of_shard")), "length"))
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = dealt.groupBy("length", "of_shard", "block").cogroup(copies.groupBy("dims", "shard", "block")).applyInPandas(
        _search_shard(count), "query_id long, vec_id long, score double")
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
