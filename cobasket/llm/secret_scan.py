"""Finding secrets with regular expressions behind a trigram inverted index.

Every rule is turned into a Boolean trigram query: a text can only match if it
holds all trigrams of one of the rule's alternatives.  Postings (trigram to
document) are kept for the queried trigrams alone and intersected by counting;
only the documents left are searched with the expression itself.  A rule
without mandatory trigrams searches every document.  All work on the documents
is done by built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.text import with_row_key
from cobasket.sources.tables import read_table

#: Alternatives that a trigram query follows before it settles for what it has.
MAX_ALTERNATIVES = 32


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long ``group`` of a match has to be."""
    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    # "AKIA" and 16 more, or 24 hex digits: the same as dropping shorter runs afterwards
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match holds in full; [] if there is none."""
    alternatives = _needed(regex_parser.parse(pattern))
    weakest = [a for a in alternatives if not any(b < a for b in alternatives)]
    return [] if frozenset() in weakest else sorted(weakest, key=sorted)


def _needed(tree) -> set[frozenset[str]]:
    needed, exact = {frozenset()}, {""}

    def both(a: set[frozenset[str]], b: set[frozenset[str]]) -> set[frozenset[str]]:
        joined = {x | y for x in a for y in b}
        return joined if len(joined) <= MAX_ALTERNATIVES else a

    def grams(texts: set[str]) -> set[frozenset[str]]:
        return {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts}

    for node in tree:
        texts = _exact([node])
        if texts is not None and len(exact) * len(texts) <= MAX_ALTERNATIVES:
            exact = {a + b for a in exact for b in texts}
            continue
        needed, exact = both(needed, grams(exact)), {""}
        name, value = str(node[0]), node[1]
        if name == "SUBPATTERN":
            needed = both(needed, _needed(value[-1]))
        elif name == "BRANCH":
            needed = both(needed, set().union(*map(_needed, value[1])))
        elif name == "MAX_REPEAT" and value[0] > 0:
            needed = both(needed, _needed(value[2]))
    return both(needed, grams(exact))


def _exact(tree) -> set[str] | None:
    """All texts that a part of an expression matches, lower-cased, if they are few."""
    texts = {""}
    for node in tree:
        name, value = str(node[0]), node[1]
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "SUBPATTERN":
            own = _exact(value[-1])
        elif name == "BRANCH":
            parts = [_exact(p) for p in value[1]]
            own = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            own = _exact(value[2])
            own = own and own | {""}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            own = {chr(c).lower() for _, c in value}
        else:
            own = None
        if own is None or len(texts) * len(own) > MAX_ALTERNATIVES:
            return None
        texts = {a + b for a in texts for b in own}
    return texts


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame | None:
    """(_id_key, _text_key, _kinds): the indexed rules that a document may match; None without any.

    ``docs`` needs _id_key, _text_key and text.
    """
    queries = [(r.kind, i, gram, len(grams)) for r in rules
               for i, grams in enumerate(trigram_query(r.pattern)) for gram in sorted(grams)]
    if not queries:
        return None
    wanted = sorted({q[2] for q in queries})
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in wanted]))
    postings = (docs.select("_id_key", "_text_key", F.lower("text").alias("low"))
                .select("_id_key", "_text_key", F.explode(held).alias("trigram")))
    rows = F.array(*[F.struct(*(F.lit(v).alias(n) for v, n in zip(q, ("kind", "alternative", "trigram", "n"))))
                     for q in queries])
    query = docs.sparkSession.range(1).select(F.inline(rows))
    return (postings.join(F.broadcast(query), "trigram")
            .groupBy("_id_key", "_text_key", "kind", "alternative", "n")
            .agg(F.count_distinct("trigram").alias("found")).where("found = n")
            .groupBy("_id_key", "_text_key").agg(F.collect_set("kind").alias("_kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches as (start, rank, end, kind), in code points.

    A match starts behind the pieces that splitting at the matches leaves, and
    behind the matches before it.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    span = "struct<start: bigint, rank: int, end: bigint, kind: string>"

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.char_length(m["gap"])
        end = start + F.char_length(m["found"])
        own = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keep = F.char_length(m["value"]) >= rule.min_chars
        return F.struct(end.alias("at"), F.when(keep, F.array_append(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    def run(at: Column, m: Column, first: Column | int, n: Column, done: Column) -> Column:
        """The state after ``n`` matches from ``first`` on, with their spans behind ``done``."""
        begin = F.struct(at.alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
        return F.aggregate(F.slice(m, first, n), begin, add, lambda own: F.struct(
            own["at"].alias("at"), F.concat(done, own["spans"]).alias("spans")))

    def whole(m: Column) -> Column:
        # Adding to an array copies it.  With about sqrt(n) blocks of sqrt(n) matches, n matches take n * sqrt(n) copies.
        block = F.ceil(F.sqrt(F.size(m))).cast("int")
        begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
        return F.aggregate(F.sequence(F.lit(1), F.size(m), block), begin,
                           lambda state, first: run(state["at"], m, first, block, state["spans"]),
                           lambda state: state["spans"])

    # An array of one, so that the matches are found once and not again for every block
    return F.get(F.transform(F.array(matches), whole), 0)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs(doc_id, text, ...)`` with ``secrets``: (start, rank, end, kind) of every match.

    Positions are code points, the end exclusive; matches are sorted by start,
    then by the rule's place in ``rules``.  Null and empty texts have none.
    """
    columns = [c for c in docs.columns if c != "secrets"]
    docs = with_row_key(docs)
    found = candidates(docs, rules)
    if found is not None:
        docs = docs.join(found, ["_id_key", "_text_key"], "left")
    spans = []
    for order, rule in enumerate(rules):
        own = _spans(F.col("text"), rule, order)
        if trigram_query(rule.pattern):
            own = F.when(F.array_contains("_kinds", rule.kind), own)
        spans.append(F.coalesce(own, F.array()))
    return docs.select(*columns, F.array_sort(F.concat(*spans)).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of every document."""
    found = find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"])).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id", *[number(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
