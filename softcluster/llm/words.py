"""Words of whole Arrow text columns, found and hashed with NumPy.

A word is a maximal run of ASCII letters and digits or of any characters
beyond ASCII; A-Z count as a-z.  In UTF-8 that is decided byte by byte, so the
column's own buffer is scanned without building Python strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Keeps the first n bytes of a little-endian 8-byte load, n from 0 to 8.
KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bytes of a word that are hashed eight at a time; the rest of longer words goes through BLAKE2.
LONG_WORD = 256
BLOCK_BYTES = 1 << 21


@dataclass
class Block:
    """Consecutive texts of a column: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: bytes ``starts[w]:ends[w]``; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole texts of ``column`` in blocks of about ``block_bytes``; a longer text is a block of its own.

    Null texts are empty.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, side="right")) - 1)
        yield Block(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * STEP
    h = (h ^ (h >> np.uint64(32))) * STEP
    return h ^ (h >> np.uint64(32))


def hash_spans(lowered: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    padded = np.concatenate([lowered, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) * MULTIPLIER + (eights[starts] & KEEP_BYTES[np.minimum(left, 8)]))
    at = np.flatnonzero(left > 8)
    done = 8
    while len(at) and done < LONG_WORD:
        part = eights[starts[at] + done] & KEEP_BYTES[np.minimum(left[at] - done, 8)]
        h[at] = mix(h[at] * MULTIPLIER + part)
        done += 8
        at = at[left[at] > done]
    for w in at:
        digest = hashlib.blake2b(lowered[starts[w] : ends[w]].tobytes(), digest_size=8).digest()
        h[w] = np.uint64(int.from_bytes(digest, "little"))
    return h


def find_words(block: Block) -> Words:
    """All words of a block with their hashes."""
    data, offsets = block.data, block.offsets
    inside = IS_WORD[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    before[borders] = False
    after[borders - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets), hash_spans(LOWER[data], starts, ends))


def chain(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, whatever text they are in."""
    n = max(0, len(hashes) - width + 1)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        h = h * MULTIPLIER + hashes[k : k + n]
    return mix(h)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, with offsets by text.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = words.counts()
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    runs = chain(words.hashes, width)
    out = np.empty(offsets[-1], dtype=np.uint64)
    full = np.repeat(counts >= width, sizes)
    at = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], sizes)
    out[full] = runs[at[full]]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        out[offsets[i]] = chain(words.hashes[words.offsets[i] : words.offsets[i + 1]], int(counts[i]))[0]
    return out, offsets
