"""Unsigned numbers in as few bytes each as the largest of them needs."""

from __future__ import annotations

import numpy as np


def pack(numbers: np.ndarray) -> bytes:
    """The width, then all lowest bytes, all second bytes and so on, which compress well."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : packed[0]] = planes.T
    return out.reshape(-1).view("<u8")
