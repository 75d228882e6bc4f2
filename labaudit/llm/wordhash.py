"""Hashes of words and word windows over Arrow string columns, in NumPy.

The helpers work on the contiguous UTF-8 bytes of many texts at once, so a task spends its time
in vectorised passes and never loops over words. Separators are ASCII, so splitting bytes equals
splitting code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 2_000_000

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93 | 1)


def byte_classes(separators: str) -> np.ndarray:
    """A 256-entry table that is true for the ASCII characters in ``separators``."""
    table = np.zeros(256, dtype=bool)
    table[list(separators.encode("ascii"))] = True
    return table


#: Space and the control characters tab to carriage return.
WHITE_SPACE = byte_classes(" \t\n\x0b\x0c\r")
#: Every ASCII character but digits and lower-case letters.
NOT_ALPHANUMERIC = byte_classes("".join(
    chr(c) for c in range(128) if not (chr(c).isdigit() or "a" <= chr(c) <= "z")))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 2**64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b)]), dtype=np.uint64)
                for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                powers: _Powers) -> np.ndarray:
    """Polynomial hashes of ``values[start:end]`` for many ranges, from one prefix sum."""
    up, down = powers.get(len(values) + 1)
    prefix = np.concatenate([[np.uint64(0)], np.cumsum(values * up[:-1], dtype=np.uint64)])
    return mix((prefix[ends] - prefix[starts]) * down[starts])


@dataclass
class Words:
    """The words of the texts of one slice, in order.

    ``row`` is each word's text within the slice; ``first`` and ``count`` give each text's words.
    ``start`` and ``end`` are byte offsets into ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @property
    def position(self) -> np.ndarray:
        """Each word's index within its text."""
        return np.arange(len(self.row)) - self.first[self.row]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words that lies within one text."""
        n = len(self.row) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.flatnonzero(self.row[:n] == self.row[size - 1:])
        return at, self.spans(at, at + size)

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences ``first`` to ``last``, the latter excluded."""
        return _range_hash(self.hash, first, last, _word_powers)


def find_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Split and hash the words of ``texts``; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint8), none, none, none.astype(np.uint64), none, none, none)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    # A word begins where a text begins or a separator ended, and ends likewise.
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    start = np.flatnonzero(after & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~after))
    hashes = _range_hash(data.astype(np.uint64) + np.uint64(1), start, end, _byte_powers)
    bounds = np.searchsorted(start, offsets)
    count = np.diff(bounds)
    return Words(data, start, end, hashes, np.repeat(np.arange(len(texts)), count), bounds[:-1], count)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most about ``size`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(lengths), 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def as_signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed ``bigint``."""
    return x.view(np.int64)
