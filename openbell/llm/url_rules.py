"""Allow and block lists for page addresses, looked up in a trie.

The trie follows a host's labels from the last to the first, then the
segments of the path, so one walk finds every rule that fits an address.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.llm.batches import prepare, written

RULES_PER_TRIE = 1_000_000      # about 300 MB in a worker; longer lists take several passes


class UrlRule(NamedTuple):
    verdict: str                # "allow" or "block"
    host: str                   # fits the host and its subdomains
    path: str = ""              # fits paths that start with it

    @property
    def text(self) -> str:
        return self.host + self.path


def build_trie(rules: Sequence[UrlRule]) -> dict:
    """Nested dictionaries: label or segment -> node.  A host node keeps its
    paths under ``None``; a path node keeps under ``None`` the rules that end
    in it, by the beginning of a segment that they ask for."""
    trie: dict = {}
    for rule in sorted(rules, key=lambda r: r.verdict == "block"):  # of equal rules, block holds
        node = trie
        for label in reversed(rule.host.split(".")) if rule.host else ():
            node = node.setdefault(label, {})
        node = node.setdefault(None, {})
        *segments, tail = rule.path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        node.setdefault(None, {})[tail] = (len(rule.text), rule.text, rule.verdict)
    return trie


def longest_rule(trie: dict, host: str, path: str) -> tuple[int, str | None, str | None]:
    """Length, text and verdict of the longest rule that fits, the one with
    the longer host if two are equally long."""
    best: tuple[int, str | None, str | None] = (-1, None, None)
    labels, segments = host.split("."), path.split("/")
    node: dict | None = trie
    for label in [*reversed(labels), ""]:
        at, last = node.get(None), len(segments) - 1
        for k, segment in enumerate(segments):
            if at is None:
                break
            for tail, found in at.get(None, {}).items():
                if segment.startswith(tail) and found[0] >= best[0]:
                    best = found
            at = at.get(segment) if k < last else None
        node = node.get(label)
        if node is None:
            break
    return best


def _look_up(trie: Broadcast):
    @F.pandas_udf("length int, rule string, verdict string")
    def look_up(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_rule(trie.value, host, path) for host, path in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["length", "rule", "verdict"])

    return look_up


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its address.

    Needs ``page_id`` and ``url``; other columns are ignored.  Returns
    ``page_id, host, path, rule, verdict`` for every row, repeated rows
    included.  The host runs from the first ``://`` to the next ``/``, ``?``,
    ``#`` or the end, with A-Z in lower case; the path from there to ``?``,
    ``#`` or the end.  A null url, or one without ``://``, has both empty.
    Where no rule fits, ``rule`` is null and the verdict is ``default``.
    """
    prepare(pages.sparkSession, __name__)
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    out = pages.select(
        "page_id", F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"),
        F.lit(None).cast("struct<length:int,rule:string,verdict:string>").alias("best"))
    for start in range(0, len(rules), RULES_PER_TRIE):
        if start:
            out = written(out, "urls")  # one trie at a time is in memory
        trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules[start:start + RULES_PER_TRIE]))
        out = out.withColumn("best", F.greatest("best", _look_up(trie)("host", "path")))
    return out.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                      F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
