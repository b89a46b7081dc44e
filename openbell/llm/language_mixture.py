"""Language identification for documents that may mix languages.

A document is taken as words drawn from several languages in unknown
proportions.  Each word has a likelihood in every language, from that
language's character trigrams.  Expectation-maximisation estimates the
proportions, and a further language is accepted only when it raises the
likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.llm.batches import WordRows, prepare, slices

BUCKETS = 1 << 16               # trigrams are hashed into this many counts
ROUNDS = 12                     # of expectation-maximisation
PENALTY = 0.02                  # log-likelihood a word must gain from a further language
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  # buckets x languages


def has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode("utf-8", "replace"))


def _trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of the words, each between spaces, and where
    each word's begin."""
    texts = [word.decode("utf-8", "replace").lower() for word in words]
    points = np.frombuffer(("  ".join(["", *texts, ""])).encode("utf-32-le"), "<u4")
    mixed = (points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA77)
             ^ points[2:] * np.uint32(0xC2B2AE3D))
    starts = np.cumsum([0, *(len(t) + 2 for t in texts)])[:-1] + 1
    return (mixed ^ mixed >> np.uint32(15)) % np.uint32(BUCKETS), starts


def _counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for part in slices(parts, "text"):
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            grams, _ = _trigrams((text or b"").split())
            counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            counts[lang] += np.bincount(grams, minlength=BUCKETS)
    for lang, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(found[used])],
            ["lang", "bucket", "n"])


def fit_languages(documents: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Learn each language's trigram frequencies from labelled documents.

    Needs ``doc_id``, ``text`` and ``lang``; rows without a language are
    ignored.  About ``per_language`` documents of every language are read,
    chosen by a hash of doc_id; a rarer language gives all it has.
    """
    prepare(documents.sparkSession, __name__)
    labelled = documents.where("lang is not null and text is not null")
    share = {lang: per_language / n for lang, n in labelled.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    limits = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.where(draw < limits[F.col("lang")])
    counts = (sample.select("lang", F.col("text").cast("binary").alias("text"))
              .mapInArrow(_counts, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _shares(likelihood: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
            allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the ``allowed`` languages in each document by
    expectation-maximisation, and the log-likelihood they reach."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        parts = likelihood * np.repeat(shares, sizes, axis=0)
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, starts, axis=0) / sizes[:, None]
    total = (likelihood * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(total), starts)


def mixture(logs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Language proportions of documents given word log-likelihoods (one row a
    word, ``sizes`` words a document, none empty)."""
    starts = np.cumsum(sizes) - sizes
    top = logs.max(axis=1, keepdims=True)
    likelihood = np.maximum(np.exp(logs - top), 1e-12)
    single = np.add.reduceat(np.log(likelihood), starts, axis=0)
    best = np.zeros_like(single)
    best[np.arange(len(sizes)), single.argmax(axis=1)] = 1
    reached, penalty = single.max(axis=1), PENALTY * sizes + np.log(sizes + 1)
    # No mixture is likelier than every word in its own best language (0).
    ahead = np.flatnonzero(-reached > penalty)
    for count in range(2, logs.shape[1] + 1):
        if not len(ahead):
            break
        rows = np.repeat(np.isin(np.arange(len(sizes)), ahead), sizes)
        part, n = likelihood[rows], sizes[ahead]
        begin = np.cumsum(n) - n
        if count == 2:
            full, limit = _shares(part, begin, n, np.ones((len(n), logs.shape[1]), part.dtype))
            order = np.argsort(-full, axis=1)
            gain = limit - reached[ahead] > penalty[ahead]
            ahead, order = ahead[gain], order[gain]
            if not len(ahead):
                break
            rows = np.repeat(np.isin(np.arange(len(sizes)), ahead), sizes)
            part, n = likelihood[rows], sizes[ahead]
            begin = np.cumsum(n) - n
        allowed = np.zeros((len(n), logs.shape[1]), part.dtype)
        np.put_along_axis(allowed, order[:, :count], 1, axis=1)
        shares, value = _shares(part, begin, n, allowed)
        better = value - reached[ahead] > penalty[ahead]
        best[ahead[better]], reached[ahead[better]] = shares[better], value[better]
        ahead, order = ahead[better], order[better]
    return best


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Estimate the languages of every document from its whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns, for
    every row, ``doc_id``, ``lang_pred`` (the language with the largest
    share), ``score`` (that share) and ``languages`` (every accepted language
    with its share).  A text that is null or has no letter, and any text under
    a model without languages, gives ``und``, 0 and an empty map.
    """
    prepare(documents.sparkSession, __name__)
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = shared.value

        def describe(words: list[bytes]) -> np.ndarray:
            if not words:
                return table[:0]
            grams, starts = _trigrams(words)
            rows = np.add.reduceat(table[grams], starts, axis=0)
            rows[[not has_letter(word) for word in words]] = 0  # marks and numbers tell nothing
            return rows

        words = WordRows(describe)
        for part in slices(parts, "text"):
            texts = [t or b"" for t in part.column("text").to_pylist()]
            rows, numbers = words.of([t.split() if languages and has_letter(t) else [] for t in texts])
            sizes = np.array([len(n) for n in numbers])
            used = np.flatnonzero(sizes)
            shares = np.zeros((len(texts), len(languages)), np.float32)
            if len(used):
                shares[used] = mixture(rows[np.concatenate(numbers)], sizes[used])
            first = shares.argmax(axis=1) if languages else None
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array([languages[first[k]] if n else UNKNOWN for k, n in enumerate(sizes)], pa.string()),
                pa.array([float(min(1, s.max())) if n else 0.0 for s, n in zip(shares, sizes)], pa.float64()),
                pa.array([[(languages[k], float(s[k])) for k in np.flatnonzero(s)] for s in shares],
                         pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "lang_pred", "score", "languages"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string,double>")


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
