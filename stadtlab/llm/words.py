"""Words of whole text columns as 64-bit hashes, computed with NumPy on Arrow's UTF-8 buffers.

Tasks use these functions where a corpus has far too many words for one Python object each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITESPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: ASCII characters that are neither letters nor digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers: dict[str, np.ndarray] = {}


class Text(NamedTuple):
    """Bytes of several documents end to end; document i (row ``first + i``) is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word hashes of several documents end to end; those of document i are hashes[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def texts(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Text]:
    """Cut a string column into runs of whole documents of about ``most`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield Text(row, data[at[row] : at[end]], at[row : end + 1] - at[row])
        row = end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to n."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        for name, x in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial hash: the bytes from i to j hash to (sums[j] - sums[i]) * BASE**-i."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums


def words(text: Text, separators: np.ndarray = WHITESPACE) -> Words:
    """Words between separators, A to Z lower-cased. A word never crosses documents."""
    data, at = LOWER[text.data], text.offsets
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = separators[data]
    inside = ~gap[1:-1]
    start, end = inside & gap[:-2], inside & gap[2:]
    edges = at[(at > 0) & (at < len(data))]
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    sums, down = rolling(data), powers(len(data))[1]
    return Words(mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, at), starts, ends)


def shingles(found: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` words in a row, and the offsets of each document's.

    A document with fewer words has its whole sequence as one; one without words has none.
    """
    h, at = found.hashes, found.offsets
    counts = np.diff(at)
    factors = np.cumprod(np.full(width, 0xD6E8FEB86659FD93, np.uint64))
    full = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for i in range(width):
        full += h[i : i + len(full)] * factors[i]
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    pick = np.repeat(at[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])
    out = np.zeros(len(pick), np.uint64)
    whole = pick < len(full)
    out[whole] = full[pick[whole]]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = h[at[i] : at[i + 1]]
        out[offsets[i]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mixed(out), offsets
