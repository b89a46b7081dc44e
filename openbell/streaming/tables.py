"""Keyed, idempotent appends to Parquet tables from micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table at ``path`` if none exists yet."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``."""
    fs, hadoop_path = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def append_new_keys(rows: DataFrame, path: str, key: list[str], schema: T.StructType,
                    range_col: str | None = None) -> None:
    """Append the rows whose key is not stored yet (first write wins).

    ``rows`` must hold one row per key.  A replayed batch finds its keys
    already stored and appends nothing.  With ``range_col`` (a key column
    that rises as data lands, such as a day or a message id), the stored
    side is read only within the batch's range of it, so Parquet min/max
    statistics skip the files of other periods instead of scanning the
    whole table for every batch.
    """
    spark = rows.sparkSession
    ensure_table(spark, path, schema)
    stored = read_table(spark, path, schema)
    if range_col is not None:
        lo, hi = rows.agg(F.min(range_col), F.max(range_col)).first()
        if lo is None:
            return
        stored = stored.where(F.col(range_col).between(lo, hi))
    fresh = rows.join(stored.select(*key), key, "left_anti")
    fresh.select(*[f.name for f in schema.fields]).write.mode("append").parquet(path)
