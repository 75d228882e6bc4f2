"""Benchmark passages in training text, found by winnowed fingerprints.

Of every few consecutive k-grams, winnowing keeps the one with the smallest hash. Two texts that
share a long enough span keep the same k-gram from it, so looking up the kept k-grams alone misses
no shared span of the guaranteed length. Each match is then extended: the whole windows around it
are looked up, which settles exactly which words are benchmark text.

The benchmark is the small side and the corpus the large one. The benchmark is taken in blocks of
bounded size; each block goes to every task, and one pass over the documents looks up that block.
Nothing of the documents is shuffled, and a passage in a third of them costs no task more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labaudit.llm.wordhash import NOT_ALPHANUMERIC, Words, find_words, text_slices
from labaudit.operators.broadcast import materialize_once

WINDOW = 10
GRAM = 5
#: Characters of benchmark text that one pass over the documents looks up.
BLOCK_CHARS = 20_000_000
HITS = "array<struct<start:int,end:int>>"


class HashIndex:
    """Looks up many hashes among a sorted set, most of them absent."""

    def __init__(self, hashes: np.ndarray):
        self.keys = np.unique(hashes)
        self._maybe = np.zeros(1 << 22, dtype=bool)
        self._maybe[self._slot(self.keys)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(42)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``hashes`` of those present, and their places among ``keys``."""
        at = np.flatnonzero(self._maybe[self._slot(hashes)])
        place = np.searchsorted(self.keys, hashes[at])
        same = self.keys[np.minimum(place, len(self.keys) - 1)] == hashes[at] if len(self.keys) else place < 0
        return at[same], place[same]


@dataclass
class Benchmark:
    """The windows of one block of items: by window length, their index and the items of each."""

    grams: HashIndex
    windows: dict[int, tuple[HashIndex, np.ndarray, np.ndarray]]
    item_ids: list


def winnow(words: Words, gram: int, window: int) -> np.ndarray:
    """Start words of the kept k-grams: the smallest hash of each ``window - gram + 1`` in a row."""
    at, hashes = words.windows(gram)
    run = window - gram + 1
    if len(at) < run:
        return at
    least = hashes[:len(at) - run + 1].copy()
    for k in range(1, run):
        np.minimum(least, hashes[k:len(at) - run + 1 + k], out=least)
    # Runs that reach into the next text keep a k-gram too many at most.
    keep = np.zeros(len(at), dtype=bool)
    for k in range(run):
        keep[k:len(at) - run + 1 + k] |= hashes[k:len(at) - run + 1 + k] == least
    # A text's runs are whole only where its own k-grams suffice, so keep all of very short texts.
    short = words.count[words.row[at]] < window
    return at[keep | short]


def index_items(items: list[tuple[object, str | None]], window: int = WINDOW, gram: int = GRAM) -> Benchmark:
    """Hash the windows of ``(item_id, text)`` rows; an item shorter than a window is one window."""
    words = find_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
    at, hashes = words.windows(window)
    by_length = {window: (hashes, words.row[at])}
    for length in np.unique(words.count[(words.count > 0) & (words.count < window)]):
        item = np.flatnonzero(words.count == length)
        first = words.first[item]
        by_length[int(length)] = (words.spans(first, first + length), item)
    windows = {}
    for length, (h, item) in by_length.items():
        order = np.argsort(h, kind="stable")
        index = HashIndex(h)
        windows[length] = (index, np.searchsorted(h[order], index.keys), np.append(item[order], -1))
    return Benchmark(HashIndex(words.windows(gram)[1]), windows, [i for i, _ in items])


def match(words: Words, benchmark: Benchmark, window: int = WINDOW,
          gram: int = GRAM) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(first word, length, items)`` of every benchmark window in the texts."""
    n = len(words.row)
    for length, (index, first, item) in benchmark.windows.items():
        if not len(index.keys) or n < length:
            continue
        if length == window:
            kept = winnow(words, gram, window)
            hit = kept[benchmark.grams.find(words.spans(kept, kept + gram))[0]]
            # Extend: every window that holds a matching k-gram.
            near = np.unique((hit[:, None] - np.arange(window - gram + 1)).ravel())
            near = near[(near >= 0) & (near <= n - window)]
        else:
            near = np.arange(n - length + 1)
        near = near[words.row[near] == words.row[near + length - 1]]
        found, place = index.find(words.spans(near, near + length))
        last = np.append(first[1:], len(item) - 1)
        for start, p in zip(near[found].tolist(), place.tolist()):
            yield start, length, item[first[p]:last[p]]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[object, str | None]]]:
    """Items in blocks of about ``block_chars`` characters, one block in memory at a time."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` with ``n_words``, ``hits`` and ``items``.

    ``benchmark`` holds ``item_id`` and ``text``. Words are runs of letters and digits, A-Z in lower
    case. ``hits`` are the spans of words covered by benchmark windows, merged where they meet;
    ``items`` the distinct ids, as text, of the items found. Null texts have no words, items without
    words are found nowhere, and an item with a null id marks words but is not listed. Columns of the
    input with these names are replaced.
    """
    spark = documents.sparkSession
    rows = documents.drop("n_words", "hits", "items")
    schema = rows.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(HITS).alias("hits"),
                         F.array().cast("array<string>").alias("items")).schema
    result = rows.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(HITS).alias("hits"),
                         F.array().cast("array<string>").alias("items"))
    blocks = _blocks(benchmark.select("item_id", "text"), block_chars)
    block, number = next(blocks, []), 0
    while block or not number:
        index = spark.sparkContext.broadcast(index_items(block))
        # Blocks after the first start from stored rows, so no task holds two of them.
        result = (materialize_once(result) if number else result).mapInArrow(_scanner(index, text), schema)
        block, number = next(blocks, []), number + 1
    return result


def _scanner(index, text: str):
    """A task function that adds one benchmark block's matches to the rows of its batches."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = index.value
        for batch in text_slices(batches, text):
            words = find_words(batch.column(text), NOT_ALPHANUMERIC, lower=True)
            covered = np.zeros(len(words.row) + 1, dtype=np.int64)
            items: dict[int, set] = {}
            for start, length, found in match(words, benchmark):
                covered[start] += 1
                covered[start + length] -= 1
                items.setdefault(int(words.row[start]), set()).update(found.tolist())
            hits, names = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            inside = np.cumsum(covered) > 0
            for row, found in items.items():
                first = int(words.first[row])
                own = inside[first:first + int(words.count[row])].copy()
                for old in hits[row]:
                    own[old["start"]:old["end"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
                hits[row] = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
                ids = {str(benchmark.item_ids[i]) for i in found if benchmark.item_ids[i] is not None}
                names[row] = sorted(ids.union(names[row]))
            for name, values in (("n_words", words.count), ("hits", hits), ("items", names)):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield batch

    return scan
