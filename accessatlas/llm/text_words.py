"""The words of many texts at once, read from their UTF-8 bytes.

All separators are ASCII characters, which no other character of UTF-8
contains, so words can be cut and lower-cased byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from accessatlas.llm.text_hash import substring_hashes

#: Bytes of text that a task works on at a time; a longer text is one block.
BLOCK_BYTES = 8_000_000


class Words(NamedTuple):
    """Words of a block of texts, in order: hash, number of the text, and
    place among the block's ``chars`` (all texts end to end, A-Z as a-z)."""

    chars: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that tells for each byte whether it lies in one of the ranges, ends included."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of at most ``BLOCK_BYTES`` of text, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes.astype(np.int64)), 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def words_of(texts: pa.Array, separators: np.ndarray) -> Words:
    """The words of ``texts``: runs of bytes that are no ``separators``. Null texts have none."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[0] == offsets[-1]:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint8), none.astype(np.uint64), none, none, none)
    chars = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    chars = chars + ((chars - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)
    solid = np.zeros(len(chars) + 2, bool)
    solid[1:-1] = ~separators[chars]
    first, last = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = offsets[(offsets > 0) & (offsets < len(chars))]  # a text's end also ends a word
    first[inner], last[inner - 1] = solid[inner + 1], solid[inner]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(chars, substring_hashes(chars, starts, ends), np.searchsorted(offsets, starts, "right") - 1, starts, ends)
