"""From raw documents to packed training windows, stage by stage.

Every stage reads what the one before it kept and returns the columns of
``documents``; the last returns where each piece of a document lies in the
packed windows.  Stages take ``(spark, docs, sf_dir)``, where ``sf_dir`` is the
folder of the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.llm.batches import ROW, numbered, sized, written
from openbell.llm.decontamination import LEAST_CHARS, find_benchmark_items
from openbell.llm.language_mixture import UNKNOWN, fit_languages, identify_languages
from openbell.llm.line_index import drop_repeated_lines, index_lines
from openbell.llm.near_duplicates import near_duplicates
from openbell.llm.queries import packed
from openbell.sources.tables import table_path


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as one value, ``document``, beside a number of its own: no
    column of the documents can clash with those of an operator."""
    return numbered(docs.select(F.struct("*").alias("document")))


def _by_row(rows: DataFrame) -> DataFrame:
    """The texts of numbered documents with the row's number as id, so that an
    operator judges rows with a repeated or null doc_id apart."""
    return rows.select(F.col(ROW).alias("doc_id"), "document.text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Numbered documents without the rows whose numbers are the ids in ``rejected``."""
    ids = sized(written(rejected.select(F.col("doc_id").alias(ROW)).distinct(), "rejected"))
    return rows.join(ids, ROW, "left_anti").select("document.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an identifiable language; those that mix several
    stay.  Where no document has a label to learn from, all with letters stay.
    A null or empty text has no language.  Repeated rows are judged alike, and an
    empty table stays empty."""
    model = fit_languages(docs.where(F.col("lang") != UNKNOWN))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _numbered(docs)
    return _without(rows, identify_languages(_by_row(rows), model).where(F.col("lang_pred") == UNKNOWN))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take long lines that many documents share out of all but one.

    Every document stays, with ``n_chars`` for its new text; a null text becomes
    an empty one.  Rows that repeat a doc_id count as one document.  An empty
    table stays empty."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    kept = drop_repeated_lines(rows, index_lines(rows))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new.get(name, F.col("document")[name]).alias(name) for name in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, that with the smallest
    doc_id; a null doc_id comes last.  Of rows that are repeated one stays.  Texts
    without words are in no group and stay, and an empty table stays empty."""
    rows = _numbered(docs)
    groups = written(near_duplicates(_by_row(rows)).select("doc_id", "component_id"), "groups")
    named = groups.join(rows.select(F.col(ROW).alias("doc_id"), F.col("document.doc_id").alias("name")), "doc_id")
    first = named.groupBy("component_id").agg(
        F.min(F.struct(F.col("name").isNull(), "name", "doc_id")).alias("first"))
    return _without(rows, groups.join(first.select("first.doc_id"), "doc_id", "left_anti"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.  Items of
    fewer than ``LEAST_CHARS`` characters, which a clean text may hold by chance, do
    not count.  Texts that are null or empty hold none; repeated rows are judged
    alike; an empty table stays empty."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    rows = _numbered(docs)
    return _without(rows, find_benchmark_items(_by_row(rows), benchmark).where(F.col("item_chars") >= LEAST_CHARS))


def packed_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training windows.  A null text
    counts as empty; repeated rows are packed each; an empty table gives no piece."""
    return packed(docs)


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmark_items", without_benchmark_items),
    ("packed_windows", packed_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the written result of the
    one before."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
