"""Passages that occur earlier in the corpus, found through difference-cover anchors.

Hashing every window of every text and grouping the hashes would move several times the corpus.
Anchors are hashed only where a word's position modulo a period is in a difference cover: a set of
residues in which every difference occurs. For any two places in the corpus some common shift moves
both to cover positions, so two equal windows always share an anchor at the same shift. Texts
therefore first send only their anchors; where an anchor repeats, it is extended to the whole
windows around it, and only those are sent to find which of them start earlier elsewhere.

Before anything is sent, each task reduces its own repeats: an anchor or window that it saw many
times travels once. A passage shared by a third of all documents thus costs each task one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labaudit.llm.wordhash import Words, as_signed, find_words, mix, text_slices

WINDOW = 20
#: Residues modulo 13 whose differences are all residues.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: An anchor at any shift below the period still lies inside the window.
ANCHOR = WINDOW - PERIOD + 1
# Hashes that a task gathers before it reduces and sends them.
GATHERED = 4_000_000
# Anchors only nominate windows, so they do without these bits of their hash. Windows keep them all.
SPARED = np.uint64(16)
# Settled places of so many neighbouring words travel together.
STRETCH = 10_000
PLACES = "hash bigint, doc_id bigint, at int, settled boolean"


def _reduced(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray, earliest: bool) -> pa.RecordBatch:
    """One open row per hash, its earliest place; the other places are settled as repeats.

    A repeat needs no partner from another task. Unless ``earliest`` places stay out of the result,
    the first place of a repeated hash is a repeat as well and gets a settled row of its own.
    """
    order = np.lexsort((at, docs, hashes))
    hashes, docs, at = hashes[order], docs[order], at[order]
    first = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    settled = ~first
    if not earliest:
        extra = first & np.concatenate([settled[1:], [False]])
        hashes, docs, at = (np.concatenate([x, x[extra]]) for x in (hashes, docs, at))
        settled = np.concatenate([settled, np.ones(extra.sum(), bool)])
    # Settled rows need no meeting. One number for a stretch of a text spreads them and compresses well.
    spread = mix((docs.astype(np.uint64) << np.uint64(20)) ^ (at // STRETCH).astype(np.uint64))
    # In the order of the texts, neighbouring rows are alike and compress well on their way.
    order = np.lexsort((at, docs))
    return pa.record_batch({"hash": as_signed(np.where(settled, spread, hashes)[order]), "doc_id": docs[order],
                            "at": at[order].astype(np.int32), "settled": settled[order]})


def _gather(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], earliest: bool) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0
    for part in found:
        parts.append(part)
        size += len(part[0])
        if size >= GATHERED:
            yield _reduced(*(np.concatenate(x) for x in zip(*parts)), earliest)
            parts, size = [], 0
    if parts:
        yield _reduced(*(np.concatenate(x) for x in zip(*parts)), earliest)


def _doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def find() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            at = np.arange(max(0, len(words.row) - ANCHOR + 1))
            at = at[words.row[at] == words.row[at + ANCHOR - 1]] if len(at) else at
            at = at[(words.count[words.row[at]] >= WINDOW) & np.isin(words.position[at] % PERIOD, COVER)]
            yield words.spans(at, at + ANCHOR) >> SPARED, _doc_ids(batch)[words.row[at]], words.position[at]

    return _gather(find(), earliest=False)


def _marked(words: Words, batch: pa.RecordBatch) -> np.ndarray:
    """The marked words of a slice, from each text's positions; a text without marks has null."""
    marks = batch.column("marks")
    lengths = np.nan_to_num(marks.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return np.repeat(words.first, lengths) + marks.flatten().to_numpy()


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash every whole window that holds a repeated anchor."""
    def find() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            anchors = _marked(words, batch)
            near = np.zeros(len(words.row) + 1, dtype=np.int64)
            np.add.at(near, np.maximum(anchors - PERIOD + 1, words.first[words.row[anchors]]), 1)
            np.add.at(near, anchors + 1, -1)
            at = np.flatnonzero(np.cumsum(near)[:max(0, len(words.row) - WINDOW + 1)] > 0)
            at = at[words.row[at] == words.row[at + WINDOW - 1]]
            yield words.spans(at, at + WINDOW), _doc_ids(batch)[words.row[at]], words.position[at]

    return _gather(find(), earliest=True)


def _repeats(earliest: bool):
    """Keep the places whose hash occurs twice, from rows sorted by hash and place."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            hashes, settled = rows.column("hash").to_numpy(), rows.column("settled").to_numpy(zero_copy_only=False)
            same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & ~settled[1:] & ~settled[:-1]])
            repeat = same if earliest else same | np.concatenate([same[1:], [False]])
            # The last row waits for the next batch, unless it is known to repeat.
            yield _places(rows.slice(0, rows.num_rows - 1), (repeat | settled)[:-1])
            held = rows.slice(rows.num_rows - 1)
            if same[-1]:
                yield _places(held, np.ones(1, bool))
        if held is not None:
            yield _places(held, held.column("settled").to_numpy(zero_copy_only=False))

    return keep


def _places(rows: pa.RecordBatch, keep: np.ndarray) -> pa.RecordBatch:
    return rows.select(["doc_id", "at"]).filter(pa.array(keep))


def _repeated_places(places: DataFrame, earliest: bool) -> DataFrame:
    """Places of repeated hashes, per document as a sorted array without doubles."""
    dealt = places.repartition("hash").sortWithinPartitions("settled", "hash", "doc_id", "at")
    return (dealt.mapInArrow(_repeats(earliest), "doc_id bigint, at int")
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("marks")))


def _pruner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words under marked windows and join the others by single spaces."""
    for batch in text_slices(batches):
        words = find_words(batch.column("text"))
        starts = _marked(words, batch)
        cover = np.zeros(len(words.row) + 1, dtype=np.int64)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + WINDOW, -1)
        gone = np.cumsum(cover)[:-1] > 0
        removed = np.bincount(words.row[gone], minlength=batch.num_rows)
        kept = []
        for i, (first, n) in enumerate(zip(words.first.tolist(), words.count.tolist())):
            stay = np.flatnonzero(~gone[first:first + n]) + first
            kept.append(b" ".join([words.data[a:b].tobytes() for a, b in zip(words.start[stay].tolist(), words.end[stay].tolist())]))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": words.count, "n_removed": removed,
                               "text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` per row of ``documents`` (``doc_id``, ``text``).

    A word goes when a window of 20 words over it also starts earlier: in a document of smaller id,
    or further up in the same one. Windows are judged on the input. The remaining words are joined
    by single spaces. Null texts have no words. Ids should be unique; rows that share one are
    treated as copies of each other, and texts with a null id stay whole.
    """
    texts = documents.select("doc_id", "text")
    anchors = _repeated_places(texts.where("doc_id is not null").mapInArrow(_anchors, PLACES), earliest=False)
    # Both left joins deal the texts out alike, so Spark shuffles them once.
    windows = texts.join(anchors, "doc_id", "left").mapInArrow(_windows, PLACES)
    marks = _repeated_places(windows, earliest=True)
    return texts.join(marks, "doc_id", "left").mapInArrow(
        _pruner, "doc_id bigint, n_words bigint, n_removed bigint, text string")
