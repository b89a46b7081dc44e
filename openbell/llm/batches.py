"""Helpers shared by the corpus operators: written intermediates, bounded
slices of Arrow batches, and per-task word tables."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from openbell.session import fresh_location, ship_by_value

# A side of a join is broadcast only when it has been counted and has at most
# this many narrow rows; larger sides are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


# Whole documents are long, so an Arrow batch holds fewer rows than usual.
BATCH_ROWS = 1000

# A task works on about this many bytes of text at once.  Its lists and tables of
# words take many times that, in every worker of an executor.
SLICE_BYTES = 1 << 20


def prepare(spark: SparkSession, name: str) -> None:
    """Ready a session for the Python tasks of the operator module ``name``:
    its code travels with the tasks, and their batches stay small."""
    ship_by_value(sys.modules[__name__], sys.modules[name])
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps reuse
    it without recomputing, and a lost executor takes nothing with it."""
    path = fresh_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Written intermediates of one run.  Each is removed once a later one has
    taken its place, so they do not pile up on the disk."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def written(self, df: DataFrame, purpose: str) -> DataFrame:
        """``df`` written under a name and read back.  An earlier table of that
        name is removed afterwards: ``df`` may still read it."""
        path = fresh_location(self.spark, purpose)
        df.write.parquet(path)
        self.remove(purpose)
        self.paths[purpose] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *purposes: str) -> None:
        """Remove tables that nothing reads any more."""
        for path in [self.paths.pop(purpose) for purpose in purposes if purpose in self.paths]:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


ROW = "_row"                    # column with a row's own number
FILE_ROWS = 1 << 40             # more than a file has


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for every row, by which rows with a
    repeated or null id can be told apart.

    The number is the row's place in its Parquet file and so is the same whenever
    the row is read.  Rows that do not come straight from files are written first.
    """
    try:
        found = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:
        return numbered(written(df, "numbered"))
    files = found.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    place = (F.col("_number") * FILE_ROWS + F.col("_at")).alias(ROW)
    return found.join(F.broadcast(files), "_file").select(*df.columns, place)  # a row for each file


def sized(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written, narrow table for broadcast when its count allows it."""
    return F.broadcast(df) if df.count() <= most else df


def _return_free_memory() -> None:
    """Give back what the allocators keep for later, where they can do so: Arrow
    has one of its own."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of a slice hold about ``most``
    bytes; a longer single text gets a slice of its own.

    A Python worker serves many tasks, so memory that is free before and after
    one goes back to the system."""
    _return_free_memory()
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    _return_free_memory()


class WordRows(dict):
    """Numbers the distinct words of a task and keeps one row of numbers for
    each, computed for all new words at once by ``describe``.

    It starts afresh beyond ``most`` words, which bounds its memory.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], most: int = 200_000):
        super().__init__()
        self.describe, self.most = describe, most
        self.new: list[bytes] = []
        self.rows: np.ndarray | None = None

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def of(self, docs: list[list[bytes]]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The row table and, for each document, its words' row numbers."""
        if len(self) > self.most:
            self.clear()
            self.rows = None
        found = [self.numbers(words) for words in docs]
        if self.new or self.rows is None:
            rows = self.describe(self.new)
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
            self.new = []
        return self.rows, found
