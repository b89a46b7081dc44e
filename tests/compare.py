"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in records]


def assert_same_rows(spark_df, duck_result, ordered: bool = False):
    dcols = [d[0] for d in duck_result.description]
    drows = rows_of(duck_result.fetchall())
    srows = rows_of(spark_df.collect())
    assert spark_df.columns == dcols
    if ordered:
        assert srows == drows
    else:
        left, right = Counter(map(repr, srows)), Counter(map(repr, drows))
        assert left == right, (list((left - right).elements())[:5],
                               list((right - left).elements())[:5])
