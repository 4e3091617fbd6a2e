"""Packing of documents into training sequences of bounded length.

Best-fit decreasing: the longest piece goes first, each into the open sequence
with the least room that still holds it. A segment tree over the remaining
capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.llm.common import documents
from accessatlas.llm.encoding import encoder
from accessatlas.llm.token_files import END_ID

SEQUENCE_TOKENS = 1024
PIECES_PER_GROUP = 50_000
#: Documents in stored order that are packed together: short against a corpus, so
#: the order survives, and long enough that the last open sequence weighs little.
STRETCH_DOCUMENTS = 2_000


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that marks
    which capacities occur."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room >= length."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, n = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.take_tightest(length) if length < capacity else None
        if found is None:
            found, n = (n, capacity), n + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            opened.put(found[0], found[1] - length)
    return sequence, offset, n


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, carried: tuple[str, ...] = ()) -> DataFrame:
    """Encode each text (null: empty), add ``end_id`` and cut what is longer
    than ``capacity`` so that only the first piece may be shorter. Every piece
    has its document's ``carried`` columns of whole numbers."""
    names = ("doc_id", "piece", "start", "length", "ids_crc32", *carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            more = [column.to_pylist() for column in batch.columns[2:]]
            for doc_id, text, *own in zip(batch.column(0).to_pylist(), batch.column(1), *more):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), *own)
                         for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            if rows:
                columns = zip(names, zip(*rows))
                yield pa.record_batch({name: pa.array(values, pa.int32() if name == "piece" else pa.int64())
                                       for name, values in columns})
    return docs.select("doc_id", "text", *carried).mapInArrow(
        run, ", ".join(f"{name} {'int' if name == 'piece' else 'long'}" for name in names))


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt at random over ``groups``, each packed by one task. A group
    wastes at most about one sequence, whatever the whole number of pieces.
    """
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset, _ = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="pack_group").assign(sequence_id=sequence + (int(key[0]) << 40), offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents: one row per piece with its place in a sequence."""
    groups = docs.count() // PIECES_PER_GROUP + 1
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity), groups, capacity)


def in_stored_order(docs: DataFrame) -> DataFrame:
    """Add each row's ``position`` in the files that ``docs`` is read from, file
    after file. Spark numbers part files, so a longer name is a later one."""
    rows = docs.withColumns({"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})
    files = (rows.groupBy(F.col("_file").alias("_name")).agg((F.max("_row") + 1).alias("n"))
             .select("_name", F.expr("sum(n) OVER (ORDER BY length(_name), _name"
                                     " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n").alias("_before")))
    return (rows.join(F.broadcast(files), F.col("_file") == F.col("_name"))
            .withColumn("position", F.col("_before") + F.col("_row")).drop("_file", "_row", "_name", "_before"))


def pack_stored_order(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                      stretch: int = STRETCH_DOCUMENTS) -> DataFrame:
    """Pack documents read from files so that sequence_id follows their stored order.

    Each stretch of consecutive documents is packed by itself. Its sequences
    come after those of earlier stretches, in the order of their first documents.
    """
    pieces = token_pieces(in_stored_order(docs.select("doc_id", "text")), tokenizer_path, capacity, carried=("position",))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["position", "piece"])
        sequence, offset, n = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        _, first = np.unique(sequence, return_index=True)
        number = np.empty(n, np.int64)
        number[np.argsort(first)] = np.arange(n)
        return (rows.drop(columns=["position", "stretch"])
                .assign(sequence_id=number[sequence] + (int(key[0]) << 40), offset=offset))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.drop("position").schema)
    return (pieces.withColumn("stretch", F.expr(f"position div {stretch}"))
            .groupBy("stretch").applyInPandas(pack, f"{schema}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents(spark, data_dir), path)
