"""Words of many texts at once: boundaries and 64-bit hashes, computed on the raw bytes.

A batch of texts is one byte buffer with offsets, as Arrow delivers it. Word
boundaries and hashes come from array operations over that buffer, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at once; bounds the temporary arrays, not the length of a text.
BLOCK_BYTES = 1 << 20

# Kinds of bytes: 0 separates words, and a word also ends between a letter and a mark.
LETTER, MARK, JOINING = 2, 3, 4
BY_WHITE_SPACE = np.full(256, JOINING, dtype=np.uint8)
BY_WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = 0
BY_WHITE_SPACE_AND_MARKS = BY_WHITE_SPACE.copy()
BY_WHITE_SPACE_AND_MARKS[[i for i in range(128) if chr(i).isalpha()]] = LETTER
BY_WHITE_SPACE_AND_MARKS[[i for i in range(0x21, 0x7F) if not chr(i).isalnum() and chr(i) != "'"]] = MARK

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``n`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of ``starts`` and ``ends`` (polynomial, then mixed)."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Words of a batch: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one buffer, and the offset of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first, last = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    return data[first:last], offsets - first


def words_of(texts: pa.Array, lower: bool, kinds: np.ndarray = BY_WHITE_SPACE) -> Words:
    """Split texts by the ``kinds`` of their bytes; ``lower`` folds A-Z before hashing."""
    data, offsets = text_bytes(texts)
    kind = np.zeros(len(data) + 2, dtype=np.uint8)
    kind[1:-1] = kinds[data]
    inside = kind != 0
    turn = kind[1:] ^ kind[:-1] == LETTER ^ MARK
    at_start = inside[1:] & (~inside[:-1] | turn)
    at_end = inside[:-1] & (~inside[1:] | turn)
    # Neighbouring texts touch in the buffer, so a text's edge also bounds a word.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    cut = edges[inside[edges] & inside[edges + 1]]
    at_start[cut] = True
    at_end[cut] = True
    starts, ends = np.flatnonzero(at_start), np.flatnonzero(at_end)
    if lower:
        data = LOWER[data]
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, side="right")))
        base = starts[first]
        block = _BYTE_VALUES[data[base : ends[last - 1]]]
        hashes[first:last] = span_hashes(block, starts[first:last] - base, ends[first:last] - base)
        first = last
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def text_slices(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``size`` bytes of text (one row at least)."""
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last
    # Python workers outlive their tasks; what Arrow no longer uses goes back to the machine.
    pa.default_memory_pool().release_unused()
