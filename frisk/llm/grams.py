"""Byte n-grams of many texts at once, as integer codes in numpy arrays of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 18


def _windows(texts: Iterable[str | None], size: int) -> Iterator[tuple[int, bytes]]:
    """(index of the text, part of it), lower-cased A-Z and with a space at either end; parts overlap by size - 1."""
    for i, text in enumerate(texts):
        data = b" " + (text or "").encode("utf-8", "surrogatepass").lower().strip() + b" "
        for start in range(0, max(1, len(data) - size + 1), BLOCK_BYTES):
            yield i, data[start:start + BLOCK_BYTES + size - 1]


def _codes(parts: list[tuple[int, bytes]], size: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(p for _, p in parts), np.uint8).astype(np.int64)
    owners = np.repeat([i for i, _ in parts], [len(p) for _, p in parts])
    n = max(0, len(data) - size + 1)
    codes = np.zeros(n, np.int64)
    for k in range(size):
        codes = codes << 8 | data[k:k + n]
    inside = np.ones(len(data), bool)
    ends = np.cumsum([len(p) for _, p in parts])
    for k in range(1, size):
        inside[np.maximum(ends - k, 0)] = False
    return codes[inside[:n]], owners[:n][inside[:n]]


def gram_blocks(texts: Iterable[str | None], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes, indices of their texts) of all n-grams of ``size`` bytes (7 at most), a quarter of a megabyte of text at a time."""
    parts, held = [], 0
    for part in _windows(texts, size):
        parts.append(part)
        held += len(part[1])
        if held >= BLOCK_BYTES:
            yield _codes(parts, size)
            parts, held = [], 0
    if parts:
        yield _codes(parts, size)
