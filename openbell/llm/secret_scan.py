"""Secrets in text, through a trigram index.

Every rule's regular expression is turned into the trigrams that a match must
hold: alternatives, each a set of trigrams.  The index lists, for each of these
trigrams, the documents that hold it; a rule's candidates are the documents in
all lists of one alternative.  Only they are searched with the expression.
Rules without such trigrams are searched for in every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.llm.batches import sized, written

ALTERNATIVES = 16               # beyond these, an expression's part counts as unknown text
SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"


class SecretRule(NamedTuple):
    kind: str
    pattern: str                # read alike by Python and Java
    least: int = 1              # characters that ``group`` must have
    group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _texts(tokens) -> list[list[str]]:
    """Alternatives of the literal texts that a parsed expression must match;
    each is a list of texts with unknown text between them."""
    found = [[""]]
    for kind, value in tokens:
        name = str(kind)
        if name == "LITERAL":
            options = [[chr(value).lower()]]
        elif name == "SUBPATTERN":
            options = _texts(value[-1])
        elif name == "BRANCH":
            options = [text for branch in value[1] for text in _texts(branch)]
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            options = [[chr(v).lower()] for _, v in value]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1) and str(value[2][0][0]) == "LITERAL":
            options = [[""], *_texts(value[2])]
        elif name == "MAX_REPEAT" and value[0] > 0:
            options = [[*text, ""] for text in _texts(value[2])]
        elif name == "AT":
            continue
        else:
            options = [["", ""]]
        if len(found) * len(options) > ALTERNATIVES:
            options = [["", ""]]
        found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in options]
    return found


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of lower-case trigrams, of which every match holds one set whole;
    None if some match may hold no trigram."""
    sets = [{text[k:k + 3] for text in texts for k in range(len(text) - 2)}
            for texts in _texts(re._parser.parse(pattern))]
    if not all(sets):
        return None
    return [s for k, s in enumerate(sets) if not any(t < s or t == s and j < k for j, t in enumerate(sets))]


def build_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram, doc_id`` for each of the given trigrams that a text holds in
    any case."""
    lowered = documents.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(documents: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigrams a document holds."""
    clauses = [(rule.kind, number, trigram, len(own)) for rule in rules
               for number, own in enumerate(trigram_query(rule.pattern)) for trigram in sorted(own)]
    wanted = documents.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, needed int")
    index = build_index(documents, sorted({clause[2] for clause in clauses}))
    return (index.distinct().join(F.broadcast(wanted), "trigram")
            .groupBy("doc_id", "kind", "clause").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
            .where("n = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """The sums of an array up to each of its places.

    Each turn adds the sum that lies 1, 2, 4, ... places before, so the work
    grows with n log n.
    """
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int")),
                        lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, numbers, lambda sums, step: F.transform(
        sums, lambda x, place: x + F.coalesce(F.get(sums, place - step), F.lit(0))))


def _spans(rule: SecretRule, order: int) -> Column:
    """All matches as ``(start, order, kind, end)``, leftmost first and without
    overlap.  A match ends where the lengths of all matches so far and of what
    lies before them add up to."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    checked = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else None
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)

    def placed(sizes: Column) -> Column:
        steps = F.zip_with(sizes, F.slice(gaps, F.lit(1), F.size(sizes)), lambda size, gap: size + gap)
        ends = _once(steps, running_sums)
        parts = F.arrays_zip(ends.alias("end"), sizes.alias("size"), (sizes if checked is None else checked).alias("checked"))
        return F.transform(F.filter(parts, lambda p: p["checked"] >= rule.least), lambda p: F.struct(
            (p["end"] - p["size"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
            p["end"].alias("end")))

    return F.when(text.rlike(rule.pattern), _once(sizes, placed)).otherwise(F.array().cast(SPANS))


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Find the matches of every rule in whole texts.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, spans`` for every row: an array of ``(start, order, kind, end)``
    in characters, end exclusive, sorted by start and then by the rules' order.
    A null text counts as empty and has no spans.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    kinds = F.array()
    if indexed:
        found = sized(written(candidates(docs, indexed), "secret-candidates").withColumnRenamed("doc_id", "_id"))
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        kinds = F.col("kinds")
    none = F.array().cast(SPANS)
    spans = [F.when(F.array_contains(kinds, rule.kind), _spans(rule, k)).otherwise(none)
             if rule in indexed else _spans(rule, k) for k, rule in enumerate(rules)]
    return docs.select("doc_id", F.array_sort(reduce(F.concat, spans)).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
