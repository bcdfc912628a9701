"""Words and shingles of whole texts as 64-bit hashes, many texts at a time.

The functions run inside tasks on Arrow string columns.  They work on the UTF-8
bytes with NumPy, in chunks of whole texts, so memory stays near the chunk size
(or the longest single text) however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 512
SHINGLE_WORDS = 5

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def _members(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    for low, high in ranges:
        found[low : high + 1] = True
    return found


# Words between white space, and words of letters, digits and non-ASCII characters.
BETWEEN_SPACES = ~_members((0x09, 0x0D), (0x20, 0x20))
LETTERS_AND_DIGITS = _members((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row bounds in those bytes); null texts are empty.

    Only the rows at hand are copied, as a batch of long texts may be large.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for first in range(0, len(texts), CHUNK_ROWS):
        part = pc.fill_null(texts.slice(first, CHUNK_ROWS).cast(pa.large_string()), "")
        _, offsets, data = part.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < len(part):
            end = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1
            end = min(max(end, row + 1), len(part))
            yield first + row, first + end, content[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
            row = end


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    up = np.full(length, _MULTIPLIER, dtype=np.uint64)
    down = np.full(length, pow(_MULTIPLIER, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=4)
def _byte_values(word_bytes: bytes) -> np.ndarray:
    """A random value per byte, the same for A-Z and a-z, and 0 for bytes between words."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return np.where(np.frombuffer(word_bytes, dtype=bool), values, np.uint64(0))


def _word_starts(content: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> np.ndarray:
    """Where each word begins; a text's first byte never continues the text before."""
    inside = word_bytes[content]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(content)]
    begins[first] = inside[first]
    return np.flatnonzero(begins)


def word_hashes(content: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, ignoring the case of A-Z; row i has words[starts[i]:starts[i + 1]]."""
    at = _word_starts(content, bounds, word_bytes)
    starts = np.searchsorted(at, bounds)
    if not len(at):
        return np.zeros(0, dtype=np.uint64), starts
    size = max(CHUNK_BYTES, 1 << (len(content) - 1).bit_length())
    up, down = _powers(size)
    # Bytes between words count 0, so each sum covers one word and the gap behind it.
    sums = np.add.reduceat(_byte_values(word_bytes.tobytes())[content] * up[: len(content)], at)
    return mixed(sums * down[at]), starts


def word_beginnings(content: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, length: int) -> np.ndarray:
    """Hash the first ``length`` bytes of every word, in the order of :func:`word_hashes`."""
    at = _word_starts(content, bounds, word_bytes)
    values = _byte_values(word_bytes.tobytes())
    padded = np.concatenate([content, np.zeros(length, dtype=np.uint8)])
    found, inside = np.full(len(at), length, dtype=np.uint64), np.ones(len(at), dtype=bool)
    for k in range(length):
        inside &= word_bytes[padded[at + k]]
        found = mixed(found + np.where(inside, values[padded[at + k]], np.uint64(0)))
    return found


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words; a shorter text that has words gives one run of them all."""
    counts = np.diff(starts)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    runs = sum((padded[k : k + len(words)] * factors[k] for k in range(size)), np.zeros(len(words), dtype=np.uint64))
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        low, high = starts[row], starts[row + 1]
        runs[low] = (words[low:high] * factors[: high - low]).sum(dtype=np.uint64) + np.uint64(high - low)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(kept)])
    position = np.arange(ends[-1]) + np.repeat(starts[:-1] - ends[:-1], kept)
    return mixed(runs[position]), ends
