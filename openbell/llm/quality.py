"""Document quality by supervised subword embeddings.

Words, their character n-grams and pairs of neighbouring words are hashed to
learned vectors; a document
is the average of its vectors, and a softmax layer turns it into the
probability of the good label.  Training is stochastic gradient descent in
NumPy over a bounded sample; scoring runs over every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.llm.batches import WordRows, prepare, slices

BUCKETS = 1 << 16
GRAMS = (2, 3, 4)               # lengths of character n-grams, in bytes
DIMENSIONS = 12
EPOCHS, LEARNING_RATE = 8, 0.5
_PRIME = np.uint64(0x9E3779B97F4A7C15)


class QualityModel(NamedTuple):
    vectors: np.ndarray         # buckets x dimensions
    layer: np.ndarray           # dimensions x 2
    bias: np.ndarray            # 2


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words and the number of each word's: the word
    itself and its n-grams, with marks at its ends."""
    marked = [b"<" + word + b">" for word in words]
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    sizes = np.array([len(m) for m in marked])
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(data))
    place = (np.arange(len(data)) - np.repeat(starts, sizes)).astype(np.uint64)
    whole = np.add.reduceat((data + np.uint64(1)) * _PRIME ** (place % np.uint64(63) + np.uint64(1)), starts)
    hashes, owners = [whole], [np.arange(len(words))]
    for n in GRAMS:
        at = np.flatnonzero(left >= n)
        value = np.full(len(at), n, np.uint64)
        for k in range(n):
            value = (value + data[at + k]) * _PRIME
            value ^= value >> np.uint64(32)
        hashes.append(value)
        owners.append(owner[at])
    order = np.argsort(np.concatenate(owners), kind="stable")
    mixed = np.concatenate(hashes)[order]
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(BUCKETS)).astype(np.int64), \
        np.bincount(np.concatenate(owners), minlength=len(words))


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hashed features of neighbouring words, from the words' own features."""
    words = words.astype(np.uint64)
    mixed = (words[:-1] * _PRIME ^ words[1:]) * _PRIME
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(BUCKETS)).astype(np.int64)


def _examples(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(parts, "text"):
        found = []
        for text in part.column("text").to_pylist():
            words, places, counts = np.unique(
                np.array((text or b"").split(), object), return_inverse=True, return_counts=True)
            if not len(words):
                found.append((np.zeros(0, np.int64), np.zeros(0)))
                continue
            features, sizes = _features(list(words))
            weights = np.bincount(features, np.repeat(counts, sizes), BUCKETS)
            pairs = _pairs(features[np.cumsum(sizes) - sizes][places])
            weights += np.bincount(pairs, minlength=BUCKETS) * (weights.sum() / len(places))
            used = np.flatnonzero(weights)
            found.append((used, weights[used] / weights.sum()))
        yield pa.RecordBatch.from_arrays([
            part.column("label"), pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())),
            pa.array([w.astype(np.float32) for _, w in found], pa.list_(pa.float32()))],
            ["label", "features", "weights"])


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = 4000, seed: int = 7) -> QualityModel:
    """Train on about ``most`` labelled documents, half of each label where
    there are enough, chosen by a hash of doc_id.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (1 good, 0 bad); unlabelled rows are ignored.  The bias is set
    to the labels' own frequencies.  Without labels every score is one half.
    """
    prepare(documents.sparkSession, __name__)
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    share = dict(marked.groupBy("label").count().collect())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    limit = F.when(F.col("label") == 1, most / 2 / share.get(1, 1)).otherwise(most / 2 / share.get(0, 1))
    chosen = marked.where(draw < limit)
    rows = (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(_examples, "label int, features array<int>, weights array<float>").toArrow())
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    layer, bias = rng.normal(0, 1 / DIMENSIONS, (DIMENSIONS, 2)), np.zeros(2)
    if not share:
        return QualityModel(vectors, layer * 0, bias)
    label = rows.column("label").to_numpy()
    examples = [(f.values.to_numpy(), w.values.to_numpy()) for f, w in zip(
        rows.column("features"), rows.column("weights"))]
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for k in rng.permutation(len(examples)):
            features, weights = examples[k]
            mean = weights @ vectors[features]
            odds = mean @ layer + bias
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[label[k]] -= 1
            back = layer @ wrong
            layer -= rate * np.outer(mean, wrong)
            bias -= rate * wrong
            vectors[features] -= rate * len(features) ** 0.5 * np.outer(weights, back)
    drawn = np.bincount(label, minlength=2) + 1
    return QualityModel(vectors, layer, bias + np.log([share.get(0, 0) + 1, share.get(1, 0) + 1]) - np.log(drawn))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Probability of the good label for every document's whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, score`` for every row.  A null text counts as empty; a text
    without words is scored by the label frequencies alone.
    """
    prepare(documents.sparkSession, __name__)
    # The softmax of two classes needs only the difference of their outputs,
    # and that of an average is the average of each feature's difference.
    gains = (model.vectors @ (model.layer[:, 1] - model.layer[:, 0])).astype(np.float32)
    shared = documents.sparkSession.sparkContext.broadcast((gains, float(model.bias[1] - model.bias[0])))

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains, bias = shared.value

        def describe(words: list[bytes]) -> np.ndarray:
            if not words:
                return np.zeros((0, 3), np.float32)
            features, sizes = _features(words)
            starts = np.cumsum(sizes) - sizes
            return np.stack([np.add.reduceat(gains[features], starts), sizes, features[starts]], 1).astype(np.float32)

        words = WordRows(describe)
        for part in slices(parts, "text"):
            rows, numbers = words.of([(t or b"").split() for t in part.column("text").to_pylist()])
            odds = np.full(len(numbers), bias)
            for k, own in enumerate(numbers):
                if len(own):
                    known = rows[own]
                    total, count = known[:, :2].sum(axis=0, dtype=np.float64)
                    pairs, each = gains[_pairs(known[:, 2])], count / len(own)
                    odds[k] += (total + each * pairs.sum(dtype=np.float64)) / (count + each * len(pairs))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, "doc_id long, score double")
