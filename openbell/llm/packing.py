"""Packing tokenized documents into fixed windows by non-negative least squares.

Documents longer than the window are cut into full windows and a rest.  The
histogram of piece lengths is all that is solved on the driver: combinations
of up to three lengths that fill a window get repeat counts by non-negative
least squares, the counts are rounded, and what remains in the histogram is
packed greedily.  Every piece then finds its sequence from its rank among the
pieces of its length, so no task ever holds more than a share of them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.llm.batches import prepare, slices, written

WINDOW = 4096
STEP = 16                       # piece lengths are counted in steps of this many tokens
END = 2                         # id that closes every document
WORDS_KEPT = 200_000            # words whose ids a task remembers
RANKED_TOGETHER = 50_000        # pieces that one task ranks, about


# Byte-level tokenizers write each byte as one printable character: printable
# bytes as themselves, the others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


MARKS = bytes({*range(33, 127)} - {*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def stays_letters(text: str) -> bool:
    """Whether ``text`` is letters alone also after the tokenizer has composed
    it and lowered its case, which turn some letters into a letter and a mark."""
    return text.lower().isalpha() and is_normalized("NFC", text)


def learn_word(known: dict[bytes, bytes], encoder, model, word: bytes) -> bytes:
    """Add to ``known`` the token ids of a word without white space, as
    little-endian 32-bit numbers.

    Marks after a letter start a new token group, so they are looked up apart.
    Letters alone are one group, which goes to the merge model directly; all
    else takes the whole tokenizer.
    """
    stem = word.rstrip(MARKS)
    if len(stem) < len(word) and (stem[-1:].isalpha() or stays_letters(stem.decode("utf-8", "replace"))):
        ids = b"".join(known.get(part) or learn_word(known, encoder, model, part)
                       for part in (stem, word[len(stem):]))
    else:
        text = word.decode("utf-8", "replace")
        if word.isalpha():
            tokens = [token.id for token in model.tokenize(text)]
        elif stays_letters(text) and "\u03a3" not in text:
            characters = text.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
            tokens = [token.id for token in model.tokenize(characters)]
        else:
            tokens = encoder.encode(text, add_special_tokens=False).ids
        ids = array("I", tokens).tobytes()
    known[word] = ids
    return ids


def tokenized_pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode whole documents and cut them at multiples of the window.

    ``tokenizer`` is the text of a byte-level tokenizer file that lowers case
    and whose token groups are runs of letters, single digits or runs of marks,
    never across white space; so words are encoded one by one and remembered.  Needs ``doc_id`` and ``text``; a null text counts as empty
    and gives the closing id alone.  Returns ``doc_id, start, length, ids,
    doc_tokens``, with ``ids`` as little-endian 32-bit numbers.
    """
    prepare(documents.sparkSession, __name__)
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(tokenizer)
    encoder.encode_special_tokens = True  # their names in a text are ordinary text
    # A worker process unpacks the value once for all its tasks, so the word
    # tables beside the tokenizer also serve the tasks that follow.
    shared = documents.sparkSession.sparkContext.broadcast((encoder, [{}, {}]))

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tables = shared.value
        encoder.encode_special_tokens = True
        model, end, most = encoder.model, array("I", [END]).tobytes(), 4 * WINDOW
        for part in slices(parts, "text"):
            if len(tables[0]) > WORDS_KEPT:  # words in use move over from the older table
                tables[:] = {}, tables[0]
            (known, older), rows = tables, []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                words = (text or b"").lower().split()
                for word in words:
                    if word not in known:
                        if word in older:
                            known[word] = older[word]
                        else:
                            learn_word(known, encoder, model, word)
                ids = b"".join([*map(known.__getitem__, words), end])
                rows += [(doc_id, at // 4, len(ids[at:at + most]) // 4, ids[at:at + most], len(ids) // 4)
                         for at in range(0, len(ids), most)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                ["doc_id", "start", "length", "ids", "doc_tokens"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        encode, "doc_id long, start long, length long, ids binary, doc_tokens long")


def combinations_filling(size: int) -> np.ndarray:
    """Histograms of one to three lengths that add up to ``size``, as columns."""
    found = {tuple(sorted(x for x in (a, b, size - a - b) if x))
             for a in range(size // 3 + 1) for b in range(a, (size - a) // 2 + 1)}
    table = np.zeros((size + 1, len(found)))
    for k, lengths in enumerate(sorted(found)):
        np.add.at(table[:, k], list(lengths), 1)
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ``|a x - b|``, by an active set: columns enter
    by their gradient and leave where their value would be negative."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-6 * max(1.0, np.abs(b).max())
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, 0, a.T @ (b - a @ x))
        if gradient.max() <= tolerance:
            break
        active[gradient.argmax()] = True
        while True:
            used = np.flatnonzero(active)
            value = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if value.min() > 0:
                break
            low = value <= 0
            step = (x[used][low] / np.maximum(x[used][low] - value[low], 1e-12)).min()
            x[used] += step * (value - x[used])
            active[used[(x[used] <= 1e-9) & low]] = False
            x[~active] = 0
            if not active.any():
                return x
        x[:] = 0
        x[used] = value
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each is used; together they use
    every piece in ``histogram`` (pieces by length in steps) exactly once."""
    size = len(histogram) - 1
    left, plans = histogram.astype(np.int64).copy(), []
    options = combinations_filling(size)
    wanted = np.rint(non_negative_least_squares(options, histogram.astype(float))).astype(np.int64)
    for k in np.argsort(-wanted):
        lengths = np.flatnonzero(options[:, k])
        count = min(wanted[k], *(left[lengths] // options[lengths, k].astype(np.int64)))
        if count > 0:
            left -= count * options[:, k].astype(np.int64)
            plans.append((np.repeat(lengths, options[lengths, k].astype(int)).tolist(), int(count)))
    while left.any():
        chosen, room = np.zeros(size + 1, np.int64), size
        while room and (fit := np.flatnonzero(left[:room + 1] > chosen[:room + 1])).size:
            length = fit[-1]
            times = min(room // length, left[length] - chosen[length])
            chosen[length] += times
            room -= times * length
        used = np.flatnonzero(chosen)
        count = (left[used] // chosen[used]).min()
        left -= count * chosen
        plans.append((np.repeat(used, chosen[used]).tolist(), int(count)))
    return plans


def pack(pieces: DataFrame) -> DataFrame:
    """Place pieces of at most ``WINDOW`` tokens into sequences.

    Needs ``doc_id``, ``start`` and ``length`` (1 or more) and keeps all other
    columns.  Adds ``sequence_id`` (from 0, without gaps) and ``offset``, the
    piece's place in its sequence; the pieces of a sequence lie side by side.
    An empty table gives an empty result.
    """
    prepare(pieces.sparkSession, __name__)
    pieces = written(pieces.withColumn("_bin", F.ceil(F.col("length") / STEP).cast("int")), "pieces")
    found = dict(pieces.groupBy("_bin").count().collect())
    histogram = np.zeros(WINDOW // STEP + 1, np.int64)
    histogram[list(found)] = list(found.values())
    slots, first, taken = [], 0, np.zeros(len(histogram), np.int64)
    for lengths, count in plan_windows(histogram):
        for place, length in enumerate(lengths):
            slots.append((length << 40 | int(taken[length]), first - int(taken[length]), place))
            taken[length] += count
        first += count
    # One row a length and combination: bounded by the histogram, not the corpus.
    table = pieces.sparkSession.sparkContext.broadcast(np.array(sorted(slots), np.int64).reshape(-1, 3))

    @F.pandas_udf("sequence_id long, place long")
    def find(bins: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        key = bins.to_numpy(np.int64) << 40 | ranks.to_numpy()
        row = table.value[np.searchsorted(table.value[:, 0], key, "right") - 1]
        return pd.DataFrame({"sequence_id": ranks.to_numpy() + row[:, 1], "place": row[:, 2]})

    groups = max(1, int(histogram.sum()) // RANKED_TOGETHER)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups * 8)))
    before = (grouped.groupBy("_bin", "_group").agg(F.count("*").alias("n"))
              .select("_bin", "_group", (F.sum("n").over(Window.partitionBy("_bin").orderBy("_group"))
                                         - F.col("n")).alias("_before")))
    ranked = grouped.withColumn("_rank", F.row_number().over(
        Window.partitionBy("_bin", "_group").orderBy("doc_id", "start")) - 1)
    placed = (ranked.join(before, ["_bin", "_group"])
              .withColumn("_slot", find("_bin", F.col("_rank") + F.col("_before")))
              .withColumn("sequence_id", F.col("_slot.sequence_id")).withColumn("_place", F.col("_slot.place")))
    ahead = Window.partitionBy("sequence_id").orderBy("_place")
    return (placed.withColumn("offset", F.sum("length").over(ahead) - F.col("length"))
            .drop("_bin", "_group", "_rank", "_before", "_slot", "_place"))
