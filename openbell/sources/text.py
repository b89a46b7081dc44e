"""Bars that feeds deliver as text: one CSV record or JSON object per line.

Lines are read as text and parsed one by one with the declared schema, so a line
that cannot be read is kept whole and touches no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.sources.tables import BARS

# How both formats write times; spaces around a value belong to it.
TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_BAD = "_unreadable"


def read_text_bars(spark: SparkSession, csv_dir: str, json_dir: str) -> tuple[DataFrame, DataFrame]:
    """The bars in the text files of two folders, and the unreadable lines
    (``format, line``): those that are cut off, have too few or too many values, or
    a value that does not fit its column."""
    options = TEXT_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD}
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in BARS) + f", {_BAD} string"
    csv = spark.read.text(csv_dir).select(F.lit("csv").alias("format"), F.col("value").alias("line"),
                                          F.from_csv("value", schema, options).alias("bar"))
    json = spark.read.text(json_dir).select(F.lit("json").alias("format"), F.col("value").alias("line"),
                                            F.from_json("value", schema, options).alias("bar"))
    lines = csv.unionByName(json)
    # Every bar has an id and a landing time, so a record without them is not complete.
    bad = F.col(f"bar.{_BAD}").isNotNull() | F.col("bar.bar_id").isNull() | F.col("bar.landed_at").isNull()
    return lines.where(~bad).select("bar.*").drop(_BAD), lines.where(bad).select("format", "line")
