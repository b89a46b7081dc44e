"""The corpus operators applied to whole tables with production parameters.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns one row for each document, page, match or
neighbour, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from openbell.llm.batches import ROW
from openbell.llm.conversation_repair import repair_conversations
from openbell.llm.decontamination import find_benchmark_items
from openbell.llm.language_mixture import fit_languages, held_out, identify_languages
from openbell.llm.line_index import drop_repeated_lines, index_lines
from openbell.llm.near_duplicates import near_duplicates
from openbell.llm.nearest_vectors import nearest_vectors
from openbell.llm.packing import pack, tokenized_pieces
from openbell.llm.periodic_runs import collapse_runs
from openbell.llm.quality import fit_quality, score_quality
from openbell.llm.resharding import reshard
from openbell.llm.secret_scan import BASE_RULES, find_secrets, span_text
from openbell.llm.source_mix import mix_sources
from openbell.llm.url_rules import UrlRule, judge_urls
from openbell.sources.tables import table_path

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
SHARDS = 24
GOOD_SCORE = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host, path, longest fitting rule and verdict."""
    return judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's main language, learned from four fifths of them."""
    docs = _table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance."""
    return find_benchmark_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *[count(rule.kind) for rule in BASE_RULES], F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's line counts and the digest of the lines it keeps."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, index_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 24 shards, written from the files it lies in now."""
    docs = _table(spark, base_dir, "documents").select("*", F.col("_metadata.file_path").alias("file"))
    files = docs.select("file").distinct().withColumn(
        "shard", F.row_number().over(Window.orderBy("file")) - 1)  # one row a file
    placed = reshard(docs.join(F.broadcast(files), "file").drop("file"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every tokenized document lies in windows of 4096."""
    return packed(_table(spark, base_dir, "documents"), tokenizer_dir)


def packed(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``documents``; the tokenizer's folder defaults to the
    environment variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        pieces = tokenized_pieces(documents, file.read())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one kept."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """How each text repeats itself: its runs, the strongest of them, and
    digests of all runs and of the text without the repeats."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation, the edits that repair it, and a
    digest of the repaired turns."""
    lines = F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"]))
    return repair_conversations(turns, conversations).withColumn(
        "repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix weighted by source takes from every document."""
    return (mix_sources(_table(spark, base_dir, "documents"))
            .groupBy(ROW, "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken")).drop(ROW))
