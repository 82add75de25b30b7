"""Words of many texts at once, as numpy arrays over an Arrow string column.

An Arrow string column keeps all its texts in one UTF-8 buffer.  The functions
here find words, lines and their fingerprints with a few vector operations over
that buffer, so a task spends nanoseconds rather than microseconds per word.

Word characters are told by single bytes.  This is exact for every pattern whose
excluded characters are ASCII, because the bytes of longer UTF-8 characters are
all above 0x7F.

A fingerprint is a 64-bit polynomial hash of the bytes with mixed output.  Two
given different words share one with a probability of about 2**-60.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
HASHED_BYTES = 1 << 16  # at a time, so that the intermediate arrays stay in the cache
_BASE = np.uint64(0x9E3779B97F4A7C1B)
_U = np.uint64


def _byte_set(keep) -> np.ndarray:
    return np.array([bool(keep(b)) for b in range(256)])


#: Words split on the space and the characters 0x09 to 0x0D.
NON_SPACE = _byte_set(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words of ASCII letters and digits and of any character beyond ASCII.
ALPHANUMERIC = _byte_set(lambda b: b >= 0x80 or chr(b).isalnum())
#: Lines split on the line feed.
NOT_NEWLINE = _byte_set(lambda b: b != 0x0A)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different inputs stay different."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, HASHED_BYTES + 1)
        for i, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


@dataclass
class Texts:
    """Some rows of a string column: their bytes and where each text starts."""
    first_row: int
    data: np.ndarray     # uint8, all texts without a gap
    offsets: np.ndarray  # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts: byte spans, fingerprints and each text's first word."""
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray    # one more than there are texts
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def _release_memory() -> None:
    """Give back what earlier batches have freed: a Python worker lives as long as its
    executor, and shares its memory with other workers and the JVM."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column in runs of whole texts of about ``max_bytes``; null reads as empty."""
    _release_memory()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """Fingerprints of ascending byte spans; ``lower`` reads A-Z as a-z."""
    out = np.empty(len(starts), np.uint64)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(int(np.searchsorted(ends, base + HASHED_BYTES, "right")), at + 1)
        s, e = starts[at:to] - base, ends[at:to] - base
        powers, inverses = _power_tables(int(e[-1]) + 1)
        sums = np.zeros(int(e[-1]) + 1, np.uint64)
        np.cumsum(values[data[base:base + e[-1]]] * powers[:e[-1]], out=sums[1:])
        out[at:to] = (sums[e] - sums[s]) * inverses[s]
        at = to
    return mix(out)


def words(texts: Texts, kind: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """Maximal runs of ``kind`` bytes inside each text, in order."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = kind[texts.data]
    bounds = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(texts.data))]
    edge = inside[1:] != inside[:-1]
    starts, ends = edge & inside[1:], edge & inside[:-1]
    joined = bounds[inside[bounds] & inside[bounds + 1]]  # a word ends where the next text begins with one
    starts[joined] = ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets),
                 span_hashes(texts.data, starts, ends, lower))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` words, also of those that cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = (total + hashes[j:j + n]) * _BASE
    return mix(total)


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words start that stay inside their text, and their texts."""
    per_text = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(per_text)), per_text)
    skipped = first[:-1] - np.concatenate([[0], np.cumsum(per_text)[:-1]])
    return np.arange(len(text)) + skipped[text], text


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in at least one of the spans."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def per_text_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's run of positions."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]
