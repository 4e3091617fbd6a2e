"""Token ids of a corpus in flat binary files, written and read by Spark tasks.

A token folder holds, per partition, ``<name>.ids`` (all token ids as
little-endian unsigned integers, 16 bits wide where the vocabulary allows it,
else 32) and ``<name>.offsets`` (per document its doc_id and its end within
the ids, as little-endian signed 64-bit integers), and a table ``parts`` that
lists the files in doc_id order with the number of ids before each of them.
Files that an interrupted task left behind are not listed and are ignored.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.llm.common import documents, shared_dir
from accessatlas.llm.encoding import encoder

END_ID = 2
PART_FIELDS = "first_id long, name string, width int, n_docs long, n_tokens long"


def _writer(folder: str, tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        width = 2 if encoder(tokenizer_path).tokenizer.get_vocab_size() <= 1 << 16 else 4
        store, root = fs.FileSystem.from_uri(folder)
        name, ids, offsets, end, n_docs, first = uuid.uuid4().hex, None, None, 0, 0, None
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if ids is None:
                    store.create_dir(root, recursive=True)
                    ids = store.open_output_stream(f"{root}/{name}.ids", buffer_size=1 << 20)
                    offsets = store.open_output_stream(f"{root}/{name}.offsets", buffer_size=1 << 16)
                    first = doc_id.as_py()
                found = np.append(np.frombuffer(encode(text.as_py() or ""), "<u4"), np.uint32(end_id))
                ids.write(found.astype(f"<u{width}").tobytes())
                end, n_docs = end + len(found), n_docs + 1
                offsets.write(np.array([doc_id.as_py(), end], "<i8").tobytes())
        if ids is not None:
            ids.close()
            offsets.close()
            yield pa.record_batch({"first_id": pa.array([first], pa.int64()), "name": [name],
                                   "width": pa.array([width], pa.int32()), "n_docs": [n_docs], "n_tokens": [end]})
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every text (null: empty) in ascending doc_id order, each followed
    by ``end_id``, into a new token folder. Rows without a doc_id are left out.

    ``folder`` is an address that every executor can write, on any store that
    pyarrow opens. Each partition writes its own files; only one row per
    partition reaches the driver, where the ids before each are summed.
    """
    ordered = (docs.where("doc_id IS NOT NULL").select("doc_id", "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    parts = sorted(map(tuple, ordered.mapInArrow(_writer(folder, tokenizer_path, end_id), PART_FIELDS).collect()))
    before = accumulate((p[-1] for p in parts), initial=0)
    rows = [(i, start, *p) for i, (p, start) in enumerate(zip(parts, before))]
    (docs.sparkSession.createDataFrame(rows, f"part int, start long, {PART_FIELDS}")
     .coalesce(1).write.parquet(f"{folder}/parts"))


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        local = isinstance(store, fs.LocalFileSystem)
        for part in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{part['name']}"
            index = np.frombuffer(store.open_input_file(f"{path}.offsets").read(), "<i8").reshape(-1, 2)
            with pa.memory_map(f"{path}.ids") if local else store.open_input_file(f"{path}.ids") as ids:
                starts = np.concatenate([[0], index[:-1, 1]])
                sums = []
                for start, end in zip(starts, index[:, 1]):
                    ids.seek(int(start) * part["width"])
                    found = np.frombuffer(ids.read(int(end - start) * part["width"]), f"<u{part['width']}")
                    sums.append(zlib.crc32(found.astype("<u4").tobytes()))
            yield pa.record_batch({"doc_id": pa.array(index[:, 0]), "start": pa.array(starts + part["start"]),
                                   "n_tokens": pa.array(index[:, 1] - starts), "ids_crc32": pa.array(sums, pa.int64())})
    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a token folder: its first place in the corpus, its
    number of ids and their checksum, read from the memory-mapped files."""
    parts = spark.read.parquet(f"{folder}/parts")
    return (parts.repartition(max(1, parts.count()), "part")
            .mapInArrow(_reader(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(documents(spark, data_dir), folder, path)
    return read_token_files(spark, folder).select("doc_id", F.col("start"), "n_tokens", "ids_crc32")
