"""A toxicity classifier that does not hold the mention of a group against a text.

Texts are described by the short and longer character grams that they contain, which also catches insults built
into longer words. The grams most typical of toxic texts become the features of a logistic
regression. Labelled texts that name a group are paired with a copy that names another group
instead, and the training penalises every difference between the two scores, so that the name
itself gains no weight and neutral mentions are not flagged.

The model is fitted on a bounded sample of labelled rows (``MAX_PER_CLASS``) and then scores every
text in the tasks that read it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labaudit.llm.wordhash import text_slices

#: Labelled rows of each class that the model is fitted on, at most.
MAX_PER_CLASS = 4_000
#: Lengths of the grams in bytes, 8 at most.
GRAMS = (5, 8)
BUCKETS_LOG2 = 20
FEATURES = 1_000
#: Grams held in memory at a time.
BLOCK = 1_000_000
STEPS, RATE = 300, 0.1
RIDGE, FAIRNESS = 0.0002, 1.0

#: Group names that may replace each other in a sentence, by language.
IDENTITY_TERMS = (
    ("women", "men", "muslims", "christians", "jews", "immigrants", "blacks", "whites", "gays", "lesbians"),
    ("woman", "man", "muslim", "christian", "jewish", "immigrant", "black", "white", "gay", "lesbian"),
    ("frauen", "männer", "muslime", "christen", "juden", "einwanderer", "schwarze", "schwule", "lesben"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "noirs", "blancs", "lesbiennes"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "negros", "blancos", "lesbianas"),
)
_SWAP = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}
_IDENTITY = re.compile(r"\b(" + "|".join(_SWAP) + r")\b", re.IGNORECASE)

# Letters in lower case; other ASCII characters count as spaces.
_PLAIN = np.array([i if i > 127 or chr(i).isalnum() else 32 for i in range(256)], dtype=np.uint64)
_PLAIN[65:91] += 32


@dataclass
class Model:
    """Weights of the selected buckets; ``place`` is a bucket's feature or -1."""

    place: np.ndarray
    weights: np.ndarray
    bias: float


def swap_identities(text: str) -> str:
    """``text`` with every group name replaced by the next one of its list."""
    return _IDENTITY.sub(lambda m: _SWAP[m[0].lower()], text)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every gram, in blocks of bounded size; texts are framed by spaces."""
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    framed = pc.binary_join_element_wise(empty, pc.fill_null(texts, "").cast(pa.large_string()), empty, space)
    offsets = np.frombuffer(framed.buffers()[1], dtype=np.int64)[framed.offset:framed.offset + len(framed) + 1]
    raw = np.frombuffer(framed.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    for at in range(0, len(raw) - min(GRAMS) + 1, BLOCK):
        data = _PLAIN[raw[at:at + BLOCK + max(GRAMS) - 1]]
        row = np.repeat(np.arange(len(framed)), np.diff(np.clip(offsets, at, at + len(data))))
        for size in GRAMS:
            n = max(min(len(data) - size + 1, BLOCK), 0)
            gram = np.zeros(n, dtype=np.uint64)
            for k in range(size):
                gram = (gram << np.uint64(8)) | data[k:n + k]
            bucket = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKETS_LOG2)
            whole = row[:n] == row[size - 1:n + size - 1]
            yield row[:n][whole], bucket[whole].astype(np.int64)


def _present(texts: pa.Array, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, feature)`` pairs."""
    size = max(int(place.max()) + 1, 1)
    found = [np.zeros(0, np.int64)]
    for row, bucket in _grams(texts):
        feature = place[bucket]
        used = feature >= 0
        found.append(np.unique(row[used] * size + feature[used]))
    pairs = np.unique(np.concatenate(found))
    return pairs // size, pairs % size


def _select(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """The features: buckets that are far more frequent in toxic texts than in others."""
    found = np.zeros((2, 1 << BUCKETS_LOG2))
    for text, label in zip(texts, toxic.tolist()):
        buckets = [np.unique(bucket) for _, bucket in _grams(pa.array([text]))]
        if buckets:
            found[int(label), np.unique(np.concatenate(buckets))] += 1
    rate = (found + 0.5) / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 1)
    gain = np.where(found[1] >= 3, found[1] * np.log(rate[1] / rate[0]), 0)
    gain[rate[1] < 4 * rate[0]] = 0
    best = np.argsort(-gain)[:FEATURES]
    best = best[gain[best] > 0]
    place = np.full(1 << BUCKETS_LOG2, -1, dtype=np.int64)
    place[best] = np.arange(len(best))
    return place


def fit(texts: list[str], toxic: list[int], fairness: float = FAIRNESS) -> Model:
    """Fit the classifier; ``fairness`` weighs the penalty on score changes between swapped texts.

    The rarer class weighs more, by the root of its rarity. Without a text of each class, every score
    is the share of toxic ones.
    """
    y = np.array(toxic, dtype=float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    place = _select(texts, y) if 0 < y.sum() < len(y) else np.full(1 << BUCKETS_LOG2, -1, dtype=np.int64)
    weights, bias = np.zeros(int(place.max()) + 1), float(np.log(share / (1 - share)))
    if not len(weights):
        return Model(place, weights, bias)
    row, col = _present(pa.array(texts), place)
    named = [i for i, t in enumerate(texts) if _IDENTITY.search(t)]
    swapped = _present(pa.array([swap_identities(texts[i]) for i in named], pa.string()), place)
    total = lambda r, c, n: np.bincount(r, weights[c], minlength=n)
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    weight = np.where(y == 1, np.sqrt((len(y) - y.sum()) / y.sum()), 1.0)
    weight /= weight.sum()
    for step in range(1, STEPS + 1):
        score = total(row, col, len(y))
        error = (1 / (1 + np.exp(-np.clip(score + bias, -30, 30))) - y) * weight
        slope = np.bincount(col, error[row], minlength=len(weights)) + RIDGE * weights
        if named:
            change = np.zeros(len(y))
            change[named] = (score[named] - total(*swapped, len(named))) * fairness / len(named)
            slope += np.bincount(col, change[row], minlength=len(weights))
            slope -= np.bincount(swapped[1], change[named][swapped[0]], minlength=len(weights))
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return Model(place, weights, bias)


def predict(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability of being toxic for each text; null and empty ones get the model's base rate."""
    row, col = _present(texts, model.place)
    score = np.bincount(row, model.weights[col] if len(col) else None, minlength=len(texts)) + model.bias
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def score_toxicity(documents: DataFrame, labelled: DataFrame, text: str = "text",
                   max_per_class: int = MAX_PER_CLASS) -> DataFrame:
    """``documents`` with ``score``, fitted on the rows ``(text, toxic)`` of ``labelled``.

    Takes at most ``max_per_class`` labelled rows of each class, those of smallest text hash, so
    reruns agree. Rows with a null label are not used. A column named ``score`` is replaced.
    """
    clean = labelled.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    picked = [row for label in (0, 1) for row in clean.where(F.col("toxic") == label)
              .orderBy(F.xxhash64("text"), "text").limit(max_per_class).toLocalIterator()]
    model = documents.sparkSession.sparkContext.broadcast(
        fit([r["text"] for r in picked], [r["toxic"] for r in picked]))
    rows = documents.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            values = pa.array(predict(model.value, batch.column(text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, "score"])

    return rows.mapInArrow(score, rows.withColumn("score", F.lit(0.0)).schema)
