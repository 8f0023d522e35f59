"""Column-at-a-time text handling inside Spark tasks.

Text operators receive Arrow batches.  `text_blocks` cuts them into blocks of
bounded size, and `Block` finds and hashes every word or line of a block with
array operations on its bytes, so no Python object is made per word.  One text
longer than the bound forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15

# Spans are hashed as polynomials modulo a prime.  Modulo a power of two, some regular
# texts would collide whatever the base is.
_PRIME = (1 << 61) - 1
_POINT = _BASE % _PRIME
# Powers are summed in parts of so many bits, so that the sums of a block don't overflow.
_PART_BITS = 21


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit integers."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _reduce(x: np.ndarray) -> np.ndarray:
    """Any 64-bit integers modulo the prime."""
    p = np.uint64(_PRIME)
    x = (x & p) + (x >> np.uint64(61))
    return np.minimum(x, x - p)  # x - p wraps to a large number where x is below p


def _times(x: np.ndarray, y: np.ndarray | np.uint64) -> np.ndarray:
    """Products modulo the prime, from halves of 30 and 31 bits."""
    half, low, quarter = np.uint64(31), np.uint64((1 << 31) - 1), np.uint64(30)
    xh, xl, yh, yl = x >> half, x & low, y >> half, y & low
    middle = xh * yl + xl * yh
    # No term reaches 2 ** 62, and their sum stays below 2 ** 64.
    return _reduce(np.uint64(2) * xh * yh + (middle >> quarter) + ((middle & (low >> np.uint64(1))) << half) + xl * yl)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    done = 1
    while done < n:
        out[done : 2 * done] = _times(out[: min(done, n - done)], np.uint64(pow(base, done, _PRIME)))
        done *= 2
    return out


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the point in parts, and its inverse powers."""
    up, mask = _powers(_POINT, n), np.uint64((1 << _PART_BITS) - 1)
    parts = np.stack([((up >> np.uint64(i * _PART_BITS)) & mask).astype(np.uint32) for i in range(3)])
    return parts, _powers(pow(_POINT, -1, _PRIME), n)


_cache = {"tables": _tables(1 << 16)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _cache["tables"][0].shape[1] < n:
        _cache["tables"] = _tables(1 << (n - 1).bit_length())
    return _cache["tables"]


def byte_set(chars: str | bytes) -> np.ndarray:
    """A table of 256 flags, true for the bytes given."""
    flags = np.zeros(256, dtype=bool)
    flags[list(chars.encode("latin-1") if isinstance(chars, str) else chars)] = True
    return flags


WHITE_SPACE = byte_set(" \t\n\v\f\r")
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))

LETTERS = byte_set(bytes(b for b in range(128) if chr(b).isalpha()))
PUNCTUATION = byte_set(bytes(b for b in range(33, 127) if not chr(b).isalnum()))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def letter_edges(data: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Positions where an ASCII letter follows one of the marks or the other way round."""
    letter, mark = LETTERS[data], marks[data]
    return np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1


class Block:
    """Some consecutive texts of a batch as one byte array.

    `offsets` has one entry more than there are texts.  NULL texts are empty.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        filled = pc.fill_null(texts.cast(pa.large_string()), "")
        filled = pa.concat_arrays([filled])
        self.n = len(filled)
        lengths = pc.binary_length(filled).to_numpy(zero_copy_only=False).astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = filled.buffers()[2]
        start = np.frombuffer(filled.buffers()[1], dtype=np.int64, count=filled.offset + 1)[filled.offset] if self.n else 0
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.bytes = raw[start : start + self.offsets[-1]]
        if lower:
            self.bytes = LOWER[self.bytes]
        self._sums: np.ndarray | None = None

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the block's bytes are flagged, by text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, text index) of each maximal run without separators;
        runs end with their text."""
        inside = ~separators[self.bytes]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        edges = self.offsets[:-1][self.offsets[1:] > self.offsets[:-1]]
        before[edges] = False
        after[edges - 1] = False  # the byte before a text's first one; the last byte for the first text
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return start, end, np.searchsorted(self.offsets, start, side="right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes give equal hashes in every
        block and process."""
        up, down = _power_tables(len(self.bytes) + 1)
        if self._sums is None:
            value = self.bytes.astype(np.uint32) + np.uint32(1)  # products stay below 2 ** 30
            self._sums = np.zeros((3, len(self.bytes) + 1), dtype=np.uint64)
            for powers, sums in zip(up, self._sums):
                np.cumsum(value * powers[: len(value)], dtype=np.uint64, out=sums[1:])
        total = np.zeros(len(start), dtype=np.uint64)
        for i, sums in enumerate(self._sums):
            part, shift = _reduce(sums[end] - sums[start]), np.uint64(i * _PART_BITS)
            total = _reduce(total + (((part << shift) & np.uint64(_PRIME)) | (part >> (np.uint64(61) - shift))))
        return mix(_times(total, down[start]))

    def distinct(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """The place of each span's text among the distinct texts, and these, compared
        byte by byte.  Spans are in order, not empty, and don't overlap."""
        change = np.zeros(len(self.bytes) + 1, dtype=np.int8)
        change[start] += 1
        change[end] -= 1
        inside = np.cumsum(change[:-1], dtype=np.int8).view(bool)
        offsets = np.concatenate([[0], np.cumsum(end - start)])
        spans = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(self.bytes[inside])])
        found = spans.dictionary_encode()
        return found.indices.to_numpy(), found.dictionary


def windows(values: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `width` consecutive values, and the first position of each
    window; windows do not cross from one owner to the next."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + values[i : i + n]
    at = np.flatnonzero(owner[:n] == owner[width - 1 :])
    return mix(total[at]), at


class HashSet:
    """Look-up of 64-bit hashes in a sorted array of distinct values, behind a bit
    table that answers for most hashes that aren't there."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        bucket = (self.values >> np.uint64(44)).astype(np.int64)
        counts = np.bincount(bucket, minlength=1 << 20)
        self.table = counts > 0
        # Where each bucket's values begin, and how many the fullest one has.
        self.first = (np.cumsum(counts) - counts).astype(np.int32)
        self.fullest = int(counts.max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are in the set, and their places in it."""
        bucket = hashes >> np.uint64(44)
        at = np.flatnonzero(self.table[bucket])
        if not len(at):
            return at, at
        wanted = hashes[at]
        if self.fullest > 8:
            place = np.minimum(np.searchsorted(self.values, wanted), len(self.values) - 1)
        else:
            place, last = self.first[bucket[at]].astype(np.int64), len(self.values) - 1
            late = np.flatnonzero(self.values[place] < wanted)
            while len(late := late[place[late] < last]):
                place[late] += 1
                late = late[self.values[place[late]] < wanted[late]]
        good = self.values[place] == wanted
        return at[good], place[good]


def stable_order(numbers: np.ndarray) -> np.ndarray:
    """The order that sorts whole numbers from 0 to 2 ** 32 - 1, equal ones as they stand.

    NumPy sorts 16-bit numbers by counting, so two such passes beat one comparing sort."""
    order = np.argsort(numbers.astype(np.uint16), kind="stable")
    if len(numbers) and numbers.max() >= 1 << 16:
        order = order[np.argsort((numbers[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def cuts(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive slices whose texts sum to at most `limit`
    bytes, or that hold one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield start, stop - start
        start = stop


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of bounded text size."""
    for batch in batches:
        for start, length in cuts(batch.column(column), limit):
            yield batch.slice(start, length)


def text_function(fn: Callable[[pa.Array], pa.Array], returns: str, limit: int = BLOCK_BYTES):
    """A column function over texts that hands `fn` slices of bounded size.

    All other columns stay in the JVM.  It counts as non-deterministic only so
    that filters on its result don't make Spark evaluate it twice.
    """
    def run(texts: pa.Array) -> pa.Array:
        parts = [fn(texts.slice(start, length)) for start, length in cuts(texts, limit)]
        return pa.concat_arrays(parts) if parts else fn(texts)

    return F.arrow_udf(run, returns).asNondeterministic()


def struct(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """One struct per text from arrays of equal length."""
    return pa.StructArray.from_arrays([pa.array(v) if not isinstance(v, pa.Array) else v for v in fields.values()], list(fields))
