"""Secrets in texts: a trigram index picks the texts that a rule's pattern can match.

1. Each rule's pattern is turned into a Boolean query over trigrams that any match
   must hold, such as "all of pas, ass, ssw ... or all of tok, oke, ken".
2. An inverted index lists, for each trigram that some query names, the texts that
   hold it. Intersecting these lists gives each rule its candidate texts.
3. The pattern runs over the candidates only. A rule without mandatory trigrams,
   such as a run of hexadecimal digits, runs over all texts.

Everything is a DataFrame expression. The index is kept for texts in lower case and
refers to them by a 64-bit hash; a chance collision only adds a candidate.

Edge cases: a missing text counts as empty and has no spans; repeated rows each get
their spans; other columns are ignored. Positions count code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import match_rows, saved, whole_text


@dataclass(frozen=True)
class Rule:
    """A pattern, and the least length of one of its groups below which a match does not count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

# Exact strings that are followed at once while a pattern is read.
_MANY = 64
# Matches of a text whose spans are gathered together.
_BLOCK = 256


def _exact(items) -> set[str] | None:
    """All strings that a part of a pattern matches, or None where they are too many to list."""
    texts = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            more = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            more = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            more = _exact(value[3])
        elif kind is op.BRANCH:
            parts = [_exact(branch) for branch in value[1]]
            more = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[1] <= 4 and (one := _exact(value[2])) is not None:
            more = {""} if value[0] == 0 else set()
            power = {""}
            for n in range(1, value[1] + 1):
                power = {a + b for a in power for b in one}
                more |= power if n >= value[0] else set()
        else:
            more = None
        if more is None or len(texts) * len(more) > _MANY:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """A query that every match satisfies: of each clause, all trigrams of one alternative.

    An empty list means that the pattern has no mandatory trigram.
    """
    clauses, texts = [], {""}

    def close() -> None:
        grams = {frozenset(t[i:i + 3].lower() for i in range(len(t) - 2)) for t in texts}
        if frozenset() not in grams:
            clauses.append({g for g in grams if not any(other < g for other in grams)})

    for item in _parser.parse(pattern):
        more = _exact([item])
        if more is not None and len(texts) * len(more) <= _MANY:
            texts = {a + b for a in texts for b in more}
        else:
            close()
            texts = more or {""}
    close()
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram, key``: which texts hold each of the trigrams."""
    low = F.lower(whole_text())
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("low"), t))
    return docs.select(F.xxhash64(whole_text()).alias("key"), low.alias("low")).select(F.explode(held).alias("trigram"), "key")


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` and a flag per rule, for the texts that some rule's trigram query selects."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for grams in clause for t in grams})
    # A text's lists are intersected as bits, 60 trigrams to a word.
    words = [trigrams[i:i + 60] for i in range(0, len(trigrams), 60)]

    def holds(grams: frozenset[str]) -> Column:
        masks = [sum(1 << i for i, t in enumerate(word) if t in grams) for word in words]
        return reduce(Column.__and__, [F.col(f"w{k}").bitwiseAND(F.lit(m)) == m for k, m in enumerate(masks) if m])

    bits = [reduce(lambda rest, it: F.when(F.col("trigram") == it[1], F.lit(1 << it[0])).otherwise(rest),
                   enumerate(word), F.lit(0).cast("long")) for word in words]
    found = index.groupBy("key").agg(*[F.bit_or(b).alias(f"w{k}") for k, b in enumerate(bits)])
    flags = [reduce(Column.__and__, [reduce(Column.__or__, map(holds, clause)) for clause in q]).alias(kind)
             for kind, q in queries.items()]
    return found.select("key", *flags).where(reduce(Column.__or__, map(F.col, queries)))


def _spans(rule: Rule, place: int) -> Column:
    """``start, rule, end`` of a rule's matches in ``text``, from what lies between them.

    Spans are gathered in blocks: adding to an array copies it, which a text with
    very many matches could not afford.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, 0).alias("match"),
                         F.regexp_extract_all("text", pattern, rule.group).alias("value"))
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(place).alias("rule"), end.alias("end")))
        found = F.when(F.length(part["value"]) >= rule.least, F.concat(done["spans"], one)).otherwise(done["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    def block(done: Column, some: Column) -> Column:
        inner = F.aggregate(some, F.struct(done["at"].alias("at"), none.alias("spans")), step)
        return F.transform(F.array(inner), lambda b: F.struct(
            b["at"].alias("at"), F.concat(done["blocks"], F.array(b["spans"])).alias("blocks")))[0]

    def blocks(all_parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_parts), F.lit(_BLOCK))
        return F.transform(firsts, lambda i: F.slice(all_parts, i, _BLOCK))

    # An array of one binds the matches, which are then searched for once.
    cut = F.transform(F.array(parts), blocks)[0]
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,rule:int,end:int>>>").alias("blocks"))
    return F.when(F.col("text").rlike(rule.pattern), F.flatten(F.aggregate(cut, start, block, lambda done: done["blocks"]))) \
        .otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``start, rule, end`` in that order; ``rule`` counts from 0."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for q in queries.values() for clause in q for grams in clause for t in grams})
    keyed = docs.select("doc_id", whole_text().alias("text"), F.xxhash64(whole_text()).alias("key"))
    if trigrams:
        keyed = match_rows(keyed, saved(candidates(saved(trigram_index(docs, trigrams)), rules)), "key", "left")
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    found = [F.when(F.col(r.kind), _spans(r, i)).otherwise(none) if queries[r.kind] else _spans(r, i)
             for i, r in enumerate(rules)]
    return keyed.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def span_text(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")
